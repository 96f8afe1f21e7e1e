"""File sources: uploaded documents, text files in unknown encodings and workbooks.

Files are listed and read with Spark's ``binaryFile`` source, so each file is
one row on the executors; decoding runs in pandas batches there.  Nothing is
read on the driver.
"""

from __future__ import annotations

import io
import json
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.tokens import token_count
from tessera.operators.corpus import page_text
from tessera.session import ship_package

# A decoder turns file bytes into pages, each a list of paragraphs.
Decoder = Callable[[bytes], list[list[str]]]

TEXT_TYPES = ("txt", "md", "csv", "tsv", "json", "jsonl", "py", "log")
HTML_TYPES = ("html", "htm")


def list_files(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(folder)


# --- text decoding -------------------------------------------------------------------------------


def decode_text(data: bytes, encoding: str | None = None) -> tuple[str, str]:
    """Text of ``data`` and the encoding used: a byte-order mark wins, then strict UTF-8,
    then strict GB18030 (which includes GBK), then the best guess of ``charset_normalizer``."""
    if encoding:
        return data.decode(encoding), encoding
    if data.startswith(b"\xef\xbb\xbf"):
        return data[3:].decode("utf-8"), "utf-8-sig"
    if data.startswith((b"\xff\xfe", b"\xfe\xff")):
        return data.decode("utf-16"), "utf-16"
    for strict in ("utf-8", "gb18030"):
        try:
            return data.decode(strict), strict
        except UnicodeDecodeError:
            pass
    try:
        from charset_normalizer import from_bytes

        best = from_bytes(data).best()
        if best is not None:
            return str(best), best.encoding
    except ImportError:
        pass
    return data.decode("gb18030", errors="replace"), "gb18030"


def _transcode(encoding: str | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for path, content in zip(b["path"], b["content"]):
                try:
                    text, enc = decode_text(bytes(content), encoding)
                    rows.append((path, enc, text, None))
                except Exception as e:
                    rows.append((path, None, None, f"{type(e).__name__}: {e}"))
            yield pd.DataFrame(rows, columns=["path", "encoding", "text", "error"])

    return run


def transcode_files(files: DataFrame, encoding: str | None = None) -> DataFrame:
    """``(path, encoding, text, error)`` per file, text as UTF-8."""
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInPandas(_transcode(encoding),
                                                       "path string, encoding string, text string, error string")


# --- documents ----------------------------------------------------------------------------------

_HTML_SNIFF = re.compile(rb"^\s*(<!doctype\s+html|<html)", re.IGNORECASE)


def file_type(path: str, head: bytes) -> str:
    name = path.rsplit("/", 1)[-1]
    ext = name.rsplit(".", 1)[-1].lower() if "." in name else ""
    if ext:
        return ext
    return "html" if _HTML_SNIFF.match(head or b"") else "txt"


def _text_pages(data: bytes) -> list[list[str]]:
    return [decode_text(data)[0].split("\n")]


def _html_pages(data: bytes) -> list[list[str]]:
    title, body = page_text(decode_text(data)[0])
    paras = [p.strip() for p in body.split("\n")]
    return [([title] if title else []) + [p for p in paras if p] or [""]]


def _json_pages(data: bytes) -> list[list[str]]:
    text = decode_text(data)[0]
    try:
        return [json.dumps(json.loads(text), ensure_ascii=False, indent=2).split("\n")]
    except ValueError:
        return [text.split("\n")]


def _xlsx_pages(data: bytes) -> list[list[str]]:
    pages = []
    for _, rows in read_xlsx(data):
        pages.append([" | ".join(c or "" for c in r) for r in rows])
    return pages


DEFAULT_DECODERS: dict[str, Decoder] = {
    **{t: _text_pages for t in TEXT_TYPES}, **{t: _html_pages for t in HTML_TYPES},
    "json": _json_pages, "xlsx": _xlsx_pages,
}


def _decode_documents(decoders: dict[str, Decoder]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for path, content in zip(b["path"], b["content"]):
                data = bytes(content or b"")
                kind = file_type(path, data[:512])
                decoder = decoders.get(kind)
                if content is None:
                    rows.append((path, kind, None, None, None, "no content"))
                    continue
                if decoder is None:
                    rows.append((path, kind, None, None, None, f"no decoder for file type '{kind}'"))
                    continue
                try:
                    for page_num, paras in enumerate(decoder(data), 1):
                        for para_id, text in enumerate(paras):
                            rows.append((path, kind, page_num, para_id, text, None))
                except Exception as e:
                    rows.append((path, kind, None, None, None, f"{type(e).__name__}: {e}"))
            yield pd.DataFrame(rows, columns=["path", "file_type", "page_num", "para_id", "text", "error"])

    return run


def read_documents(spark: SparkSession, folder: str, decoders: dict[str, Decoder] | None = None) -> DataFrame:
    """Paragraph rows of every file in ``folder`` (see :func:`decode_documents`)."""
    return decode_documents(list_files(spark, folder), decoders)


def decode_documents(files: DataFrame, decoders: dict[str, Decoder] | None = None) -> DataFrame:
    """Paragraph rows ``(path, file_type, page_num, para_id, text, tokens, error)`` of files ``(path, content)``.

    Files are typed by extension, or by sniffing HTML when they have none.
    PDF and Office decoders are caller-supplied (``decoders`` maps a file type
    to a function from bytes to pages of paragraphs); a file without a
    decoder, or one whose decoder fails, becomes a single error row.
    """
    merged = {**DEFAULT_DECODERS, **(decoders or {})}
    ship_package(files.sparkSession)
    out = files.select("path", "content").mapInPandas(_decode_documents(merged), "path string, file_type string, page_num int, para_id int, "
                                                      "text string, error string")
    return out.select("path", "file_type", "page_num", "para_id", "text",
                      token_count(F.col("text")).alias("tokens"), "error")


# --- workbooks -----------------------------------------------------------------------------------

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def read_xlsx(data: bytes) -> list[tuple[str, list[list[str | None]]]]:
    """Sheets of an ``.xlsx`` workbook as ``(sheet name, rows of cell text)``, read with the
    standard library (the workbook is a zip of XML parts)."""
    z = zipfile.ZipFile(io.BytesIO(data))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        root = ET.fromstring(z.read("xl/sharedStrings.xml"))
        for si in root.findall("m:si", _NS):
            shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels}
    sheets = []
    for sh in wb.find("m:sheets", _NS):
        target = targets[sh.get(_REL)].lstrip("/")
        part = target if target.startswith("xl/") else f"xl/{target}"
        root = ET.fromstring(z.read(part))
        rows = []
        for row in root.iter(f"{{{_NS['m']}}}row"):
            cells: dict[int, str | None] = {}
            for c in row.findall("m:c", _NS):
                kind, v = c.get("t"), c.find("m:v", _NS)
                if kind == "s" and v is not None:
                    value = shared[int(v.text)]
                elif kind == "inlineStr":
                    value = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
                else:
                    value = v.text if v is not None else None
                cells[_col_index(c.get("r"))] = value
            width = max(cells) + 1 if cells else 0
            rows.append([cells.get(i) for i in range(width)])
        sheets.append((sh.get("name"), rows))
    return sheets


def _workbook_rows(all_sheets: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for path, content in zip(b["path"], b["content"]):
                try:
                    sheets = read_xlsx(bytes(content))
                except Exception as e:
                    out.append((path, None, None, None, f"{type(e).__name__}: {e}"))
                    continue
                for sheet, rows in (sheets if all_sheets else sheets[:1]):
                    if not rows:
                        continue
                    header = [h if h is not None else "" for h in rows[0]]
                    for n, r in enumerate(rows[1:], 1):
                        record = {header[i]: r[i] for i in range(min(len(header), len(r))) if header[i]}
                        out.append((path, sheet, n, record, None))
            yield pd.DataFrame(out, columns=["path", "sheet", "row_num", "cells", "error"])

    return run


def read_workbooks(files: DataFrame, all_sheets: bool = False) -> DataFrame:
    """Rows of workbooks ``(path, content)``: ``(path, sheet, row_num, cells map, error)``,
    first row as header; only the first sheet unless ``all_sheets``."""
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInPandas(_workbook_rows(all_sheets), "path string, sheet string, row_num int, "
                                                         "cells map<string,string>, error string")


# --- delimited and JSON lines -------------------------------------------------------------------


def read_delimited(spark: SparkSession, path: str, sep: str = ",", schema: str | None = None) -> DataFrame:
    """CSV or TSV with a header row; malformed lines are skipped."""
    reader = spark.read.option("header", "true").option("sep", sep).option("mode", "DROPMALFORMED")
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_delimited(df: DataFrame, path: str, sep: str = "\t", header: bool = False) -> None:
    """UTF-8 delimited export (headerless load files by default)."""
    df.write.mode("overwrite").option("sep", sep).option("header", str(header).lower()).option(
        "encoding", "UTF-8").csv(path)


def read_jsonl(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """JSON lines with a schema; unparsable lines are skipped."""
    return spark.read.schema(schema).option("mode", "DROPMALFORMED").json(path)


def write_jsonl(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)
