"""Ingestion jobs: database sync, staff appraisal workbooks, uploaded documents and
text files in unknown encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import ordered_join, spread
from tessera.plans.corpus import refresh_chunk_store
from tessera.session import run_dir
from tessera.sources import files, sinks, sync
from tessera.sources.tables import Tables

# The synced billing tables: hash field, shard count, condition and target naming.
BILLING_SYNC = (
    sync.SyncSpec("order_line", "id", 5, prefix="ods_"),
    sync.SyncSpec("user_order", "order_id", 5, prefix="ods_"),
    sync.SyncSpec("order_payment", "id", 5, prefix="ods_"),
    sync.SyncSpec("advance_line", "advance_id", 5, prefix="ods_"),
    sync.SyncSpec("receipt_detail", "product_id", 5, prefix="ods_"),
    sync.SyncSpec("contract_line", "contract_id", 5, where="delete_flag = 0", prefix="ods_", suffix="_live"),
    sync.SyncSpec("contract_item", "contract_id", 5, prefix="ods_"),
    sync.SyncSpec("bank_contract", "id", 5, prefix="dim_"),
    sync.SyncSpec("project", "id", 5, prefix="dim_"),
    sync.SyncSpec("product", "id", 5, prefix="dim_"),
)


def table_sync(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Copy the billing tables from ``base`` into warehouse tables in hash shards, with a status row each."""
    target = target or run_dir(spark, "sync")
    return sync.sync_manifest(spark, sync.parquet_reader(spark, base), BILLING_SYNC, target)


# Header texts of the appraisal workbook columns, in output order, with our column names.
APPRAISAL_COLUMNS = (
    ("姓名", "name", "string"),
    ("职位", "position", "string"),
    ("对用户访谈次数", "user_interviews", "int"),
    ("个人分享次数", "talks_given", "int"),
    ("竞争力构想报告", "competitiveness_reports", "int"),
    ("原创预研报告数", "research_reports", "int"),
    ("第三方应用接入数", "third_party_integrations", "int"),
    ("新技术&新工具实际采用数", "new_tools_adopted", "int"),
)


def month_from_filename(path) -> F.Column:
    """Month start from the fifth ``_``-separated part of the file stem (``yyyyMM``); NULL if unreadable."""
    stem = F.regexp_extract(path, r"([^/]+?)(\.[^./]*)?$", 1)
    part = F.try_element_at(F.split(stem, "_"), F.lit(5))
    ok = part.rlike(r"^[0-9]{4}(0[1-9]|1[0-2])$")
    return F.when(ok, F.make_date(part.substr(1, 4).cast("int"), part.substr(5, 2).cast("int"), F.lit(1)))


def _uploads(spark: SparkSession, base: str) -> DataFrame:
    """Uploaded files ``(path, content)``; a path is the upload's id and its name."""
    path = F.concat_ws("/", F.col("id").cast("string"), "name")
    return spread(Tables(spark, base).upload).select(path.alias("path"), "content")


def appraisal_rows(workbooks: DataFrame) -> DataFrame:
    """Month plus the eight known columns, in fixed order, from every workbook's first sheet.

    An unreadable workbook gives one row with its error."""
    rows = files.read_workbooks(workbooks)

    def cell(header: str, dtype: str) -> F.Column:
        text = F.try_element_at("cells", F.lit(header))
        return text if dtype == "string" else F.when(text.rlike(r"^-?[0-9]+(\.0+)?$"), text.cast("double").cast("int"))

    return rows.select(month_from_filename(F.col("path")).alias("month"),
                       *[cell(header, dtype).alias(name) for header, name, dtype in APPRAISAL_COLUMNS],
                       F.col("path").alias("source_file"), "error")


def appraisal_import(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Merge the uploaded appraisal workbooks and load them once into ``target``.

    A workbook delivered twice counts once.  The load label is a digest of all
    names and contents, so re-running on the same files loads nothing new.
    Returns the loaded rows read back."""
    target = target or run_dir(spark, "appraisals")
    books = _uploads(spark, base).where(F.lower("path").endswith(".xlsx")).select(
        F.substring_index("path", "/", -1).alias("path"), "content").distinct()
    files_hash = F.xxhash64("path", "content")
    n, mixed = books.agg(F.count(F.lit(1)), F.bit_xor(files_hash)).first()
    label = f"{n}-{(mixed or 0) % 2 ** 64:016x}"
    sinks.load_once(appraisal_rows(books), target, label)
    return spark.read.parquet(f"{target}/label={label}")


def read_documents(spark: SparkSession, base: str) -> DataFrame:
    """Paragraph rows of every upload, with one error row for each that cannot be read."""
    upload_id = F.substring_index("path", "/", 1).cast("bigint")
    return files.decode_documents(_uploads(spark, base)).select(upload_id.alias("id"), "*")


def transcode_text_files(spark: SparkSession, base: str) -> DataFrame:
    """Every uploaded text file decoded to UTF-8 with the detected encoding."""
    extension = F.lower(F.regexp_extract("path", r"\.([^./]*)$", 1))
    return files.transcode_files(_uploads(spark, base).where(extension.isin("", *files.TEXT_TYPES, *files.HTML_TYPES)))


def index_uploads(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Keep the chunks of all readable uploads in the chunk store at ``target``.

    Only new and changed files are chunked.  Unreadable files are listed with
    their errors in the table ``<target>-unreadable``."""
    target = target or run_dir(spark, "upload_chunks")
    found = sinks.overwrite_table(read_documents(spark, base), run_dir(spark, "upload_paragraphs"))
    sinks.overwrite_table(found.where("error IS NOT NULL").select("id", "path", "error"), f"{target}-unreadable")
    texts = found.where("error IS NULL").groupBy(F.col("id").alias("doc_id")).agg(
        ordered_join(F.col("text"), [F.col("page_num"), F.col("para_id")], "\n").alias("text"))
    chunks, _ = refresh_chunk_store(spark, texts, target)
    titles = Tables(spark, base).upload.select("id", F.col("name").alias("title"))
    return chunks.withColumnRenamed("doc_id", "id").join(titles, "id").select("id", "chunk_id", "title", "content", "tokens")
