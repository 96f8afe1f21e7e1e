"""Operators for models, tools, metrics, messages, key-value state, files and small tables.

Rows here are made up for the tests: conversations, tool calls, model replies,
file contents and workbook cells are invented to exercise each rule.
"""

from __future__ import annotations

import io
import os
import sys
import tempfile
import zipfile

from pyspark import cloudpickle
from pyspark.sql import functions as F

from tessera.sources import sinks
from tessera.operators import evaluation as ev
from tessera.operators import inference as inf
from tessera.operators import keyvalue as kv
from tessera.operators import messages as msg


# The models and tools below run on executors, which cannot import this test module; it travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def echo_model(prompts):
    return [p.upper() for p in prompts]


def flaky_model(prompts):
    if any("fail-once" in p for p in prompts) and not os.path.exists(FLAG):
        open(FLAG, "w").close()
        raise inf.TransientError("try again")
    if any("reject" in p for p in prompts):
        raise inf.BadRequest("not allowed")
    return [f"ok:{p}" for p in prompts]


FLAG = os.path.join(tempfile.mkdtemp(prefix="flaky-"), "failed-once")


def test_batch_infer_dedups_caches_and_retries(spark):
    reqs = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "id int, prompt string")
    answered, cache = inf.batch_infer(reqs, "prompt", echo_model)
    got = {r.id: r.reply for r in answered.collect()}
    assert got == {1: "A", 2: "A", 3: "B"}
    assert cache.count() == 2
    more = spark.createDataFrame([(4, "a"), (5, "c")], "id int, prompt string")
    answered2, cache2 = inf.batch_infer(more, "prompt", echo_model, cache=cache)
    assert {r.id: r.reply for r in answered2.collect()} == {4: "A", 5: "C"}
    assert [r.prompt for r in cache2.collect()] == ["c"]
    odd = spark.createDataFrame([(1, "fail-once"), (2, "reject")], "id int, prompt string")
    out, _ = inf.batch_infer(odd, "prompt", flaky_model, batch_size=1, backoff=0.0)
    rows = {r.id: (r.reply, r.error) for r in out.collect()}
    assert rows[1] == ("ok:fail-once", None)
    assert rows[2][0] is None and rows[2][1].startswith("bad_request")


def add_tool(args):
    return args["a"] + args["b"]


def test_apply_tools_checks_arguments(spark):
    calls = spark.createDataFrame(
        [(1, "add", '{"a": 1, "b": 2}'), (2, "add", '{"a": 1}'), (3, "nope", "{}"), (4, "add", "not json"),
         (5, "add", '{"a": "x", "b": 2}')], "call_id bigint, name string, arguments string")
    specs = spark.createDataFrame([("add", ["a", "b"])], "name string, required array<string>")
    got = {r.call_id: (r.result, r.error) for r in inf.apply_tools(calls, specs, {"add": add_tool}).collect()}
    assert got[1] == ("3", None)
    assert got[2][1] == "missing required arguments: b"
    assert got[3][1] == "unknown tool: nope"
    assert got[4][1] == "arguments are not a JSON object"
    assert got[5][1].startswith("TypeError")


def test_hashing_embedder_is_unit_and_stable():
    e = inf.hashing_embedder(16)
    a, b = e(["Leak in the lift", "leak in the LIFT"])
    assert a == b and abs(sum(x * x for x in a) - 1.0) < 1e-5


def test_metrics(spark):
    math = spark.createDataFrame([("It is 1,234.0", "1234"), ("+5 then 7", "7"), ("none", "3"), ("2.50", "2.5")],
                                 "completion string, answer string")
    r = ev.numeric_accuracy(math).collect()[0]
    assert (r["count"], r["correct"], r["percent"]) == (4, 3, 75.0)
    code = spark.createDataFrame([("a,b", True, False), ("a", False, False), ("b", False, True)],
                                 "tags string, executable_code boolean, missing_code boolean")
    rates = {r.tag: r for r in ev.execution_rates(code).collect()}
    assert (rates["a"].n, rates["a"].n_executable, rates["a"].executable_pct) == (2, 1, 50.0)
    assert (rates["b"].n_missing, rates["b"].executable_with_code_pct) == (1, 100.0)
    assert [r.tags for r in ev.failed_cases(code, "a", "executable_code").collect()] == ["a"]
    charts = spark.createDataFrame([("q<|im_end|>", True, True, "Right"), ("q", True, False, "right"),
                                    ("q", True, True, "wrong")], "query string, has_figure boolean, "
                                                                  "error_free boolean, verdict string")
    acc = {r.level: r.accuracy for r in ev.judged_accuracy(charts).collect()}
    assert acc == {"easy": 100.0, "hard": 0.0, "all": 33.33}
    metrics = spark.createDataFrame([("m1", "x", 1.234), ("m1", "y", 2.0), ("m2", "x", 3.456)],
                                    "model string, metric string, value double")
    board = {r.model: (r.x, r.y) for r in ev.scoreboard(metrics, ["x", "y"]).collect()}
    assert board == {"m1": (1.23, 2.0), "m2": (3.46, None)}


def test_tool_call_styles(spark):
    logs = spark.createDataFrame([
        (1, '<tool_call>\n{"name": "weather", "arguments": {"city": "X"}}\n</tool_call>\n'
            '<tool_response>\nsunny\n</tool_response>'),
        (2, "✿FUNCTION✿: weather\n✿ARGS✿: {\"city\": \"Y\"}\n✿RESULT✿: rain\n✿RETURN✿: ok"),
        (3, "Thought: check\nAction: weather\nAction Input: {\"city\": \"Z\"}\nObservation: snow\nThought: done"),
    ], "gen_id bigint, text string")
    got = {r.gen_id: (r.style, r.name, r.observation) for r in msg.extract_tool_calls(logs).collect()}
    assert got == {1: ("tagged", "weather", "sunny"), 2: ("marked", "weather", "rain"), 3: ("react", "weather", "snow")}


def test_gather_answers(spark):
    replies = spark.createDataFrame([
        (1, 2, '{"res": "ans", "content": "second"}'), (1, 1, '{"res": "ans", "content": "first"}'),
        (1, 3, '{"res": "none", "content": ""}'), (1, 4, "none"), (2, 1, "plain text")],
        "question_id int, chunk_index int, reply string")
    got = {r.question_id: r.answer for r in msg.gather_answers(replies).collect()}
    assert got == {1: "first\n\nsecond", 2: "plain text"}


def test_messages_content_and_files(spark):
    schema = ("conv_id bigint, turn bigint, role string, content array<struct<text:string,image:string,"
              "file:string,audio:string,video:string>>")
    rows = [(1, 0, "user", [(None, None, "/docs/a.pdf", None, None), ("hi", None, None, None, None)]),
            (1, 1, "assistant", [("ok", "img/b.png", None, None, None)]),
            (1, 2, "user", [(None, None, "/docs/a.pdf", None, None), (None, None, "c.txt", None, None)])]
    df = spark.createDataFrame(rows, schema)
    flat = {r.turn: r.text for r in msg.flatten_content(df).collect()}
    assert flat == {0: "[attachments: a.pdf]\nhi", 1: "ok", 2: "[attachments: a.pdf, c.txt]\n"}
    files = msg.referenced_files(df, defaults=["d.md", "c.txt"]).collect()[0].files
    assert files == ["d.md", "c.txt", "/docs/a.pdf", "img/b.png"]


def test_key_value_replay(spark):
    ops = spark.createDataFrame([
        ("/a/b", "put", "1", 1), ("a/b", "update", "2", 2), ("a/c", "put", "3", 3), ("a/c", "delete", None, 4),
        ("a/d", "put", "4", 5), ("a/d", "bogus", "5", 6), ("/x", "put", "6", 7)], "key string, op string, value string, seq int")
    state = kv.replay_log(ops)
    assert {r.key: r.value for r in state.collect()} == {"a/b": "2", "a/d": "4", "x": "6"}
    keys = spark.createDataFrame([("/a/b",), ("a/zz",)], "key string")
    assert {r.requested: r.value for r in kv.lookup_keys(state, keys).collect()} == {"/a/b": "2", "a/zz": None}
    assert sorted((r.key, r.value) for r in kv.scan_prefix(state, "/a").collect()) == [("b", "2"), ("d", "4")]


def test_page_catalog(spark):
    ev_rows = [("u1", "save", "t1", 1), ("u1", "toggle", None, 2), ("u2", "save", "t2", 3), ("u2", "toggle", None, 4),
               ("u2", "save", "t2b", 5), ("u3", "save", "t3", 6), ("u3", "remove", None, 7),
               ("u4", "toggle", None, 8), ("u4", "save", "t4", 9)]
    df = spark.createDataFrame(ev_rows, "url string, event string, title string, seq int").withColumn(
        "time", F.lit("2024-01-01").cast("date"))
    got = {r.url: (r.title, r.checked) for r in kv.page_catalog(df).collect()}
    assert got == {"u1": ("t1", False), "u2": ("t2b", True), "u4": ("t4", True)}


def test_transcode_and_documents(spark):
    from tessera.sources import files

    folder = tempfile.mkdtemp(prefix="files-")
    text = "物业费缴费通知\n第二行"
    with open(os.path.join(folder, "gbk.txt"), "wb") as fh:
        fh.write(text.encode("gbk"))
    with open(os.path.join(folder, "bom.txt"), "wb") as fh:
        fh.write(text.encode("utf-8-sig"))
    with open(os.path.join(folder, "page"), "wb") as fh:
        fh.write(b"<!DOCTYPE html><html><head><title>T</title></head><body><p>One</p>\n<p>Two</p></body></html>")
    with open(os.path.join(folder, "scan.pdf"), "wb") as fh:
        fh.write(b"%PDF-1.4 not really")
    out = {os.path.basename(r.path): r for r in files.transcode_files(
        files.list_files(spark, folder, "*.txt")).collect()}
    assert out["gbk.txt"].text == text and out["bom.txt"].text == text and out["bom.txt"].encoding == "utf-8-sig"
    docs = files.read_documents(spark, folder).collect()
    page = [r for r in docs if r.path.endswith("/page")]
    assert page[0].file_type == "html" and [r.text for r in page] == ["T", "One", "Two"]
    pdf = [r for r in docs if r.path.endswith("scan.pdf")]
    assert len(pdf) == 1 and pdf[0].error == "no decoder for file type 'pdf'"


def test_workbook_reader_and_month():
    from tessera.sources.files import read_xlsx

    sheet = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t>n</t></is></c></row>'
             '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="C2"><v>3</v></c></row></sheetData></worksheet>')
    parts = {
        "xl/workbook.xml": '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                           'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                           '<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                                      'relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml" '
                                      'Type="x"/></Relationships>',
        "xl/sharedStrings.xml": '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                                '<si><t>name</t></si><si><t>Ann</t></si></sst>',
        "xl/worksheets/sheet1.xml": sheet,
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for k, v in parts.items():
            z.writestr(k, v)
    assert read_xlsx(buf.getvalue()) == [("S", [["name", None, "n"], ["Ann", None, "3"]])]


def test_month_from_filename(spark):
    from tessera.plans.ingest import month_from_filename

    df = spark.createDataFrame([("/x/a_b_c_d_202405.xlsx",), ("/x/a_b_c_d_202413.xlsx",), ("/x/short_202405.xlsx",)],
                               "p string")
    got = [r[0] for r in df.select(month_from_filename(F.col("p"))).collect()]
    assert [str(g) if g else None for g in got] == ["2024-05-01", None, None]


def test_refresh_chunks_is_incremental(spark):
    from tessera.plans.corpus import refresh_chunk_store

    target = os.path.join(tempfile.mkdtemp(prefix="store-"), "chunks")
    v1 = spark.createDataFrame([(1, "alpha beta"), (2, "gamma"), (3, "delta")], "doc_id bigint, text string")
    t1, n1 = refresh_chunk_store(spark, v1, target)
    assert n1 == 3 and t1.count() == 3
    t2, n2 = refresh_chunk_store(spark, v1, target)
    assert n2 == 0 and sorted(t2.collect()) == sorted(t1.collect())
    v2 = spark.createDataFrame([(1, "alpha beta"), (2, "gamma changed"), (4, "new")], "doc_id bigint, text string")
    t3, n3 = refresh_chunk_store(spark, v2, target)
    assert n3 == 2
    assert sorted((r.doc_id, r.content) for r in t3.collect()) == [(1, "alpha beta"), (2, "gamma changed"), (4, "new")]


def test_tables_to_markdown(spark):
    from tessera.operators.corpus import tables_to_markdown

    df = spark.createDataFrame([(1, 2, "x", None), (1, 1, None, None), (1, 3, None, None), (2, 1, "a|b", None)],
                               "g int, k int, v string, empty string")
    got = {r.g: r.markdown for r in tables_to_markdown(df, "g", ["k"]).collect()}
    assert got[1] == "| k | v |\n| --- | --- |\n| 1 |  |\n| 2 | x |\n| 3 |  |"
    assert got[2] == "| k | v |\n| --- | --- |\n| 1 | a\\|b |"


def test_resolve_names(spark):
    from tessera.operators.chat import resolve_names

    names = spark.createDataFrame([("Ann",), ("Bob",), ("Zed",)], "name string")
    directory = spark.createDataFrame([("Ann", 7), ("Ann", 3), ("Bob", 5)], "name string, id int")
    got = {r.name: r.directory_id for r in resolve_names(names, directory).collect()}
    assert got == {"Ann": 3, "Bob": 5, "Zed": None}


def test_empty_partitions_are_cleared(spark, tmp_path):
    target = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "c")], "id long, part string")
    sinks.overwrite_partitions(rows, target, "part", ["a", "b", "c"])
    sinks.overwrite_partitions(rows.where("part = 'b'"), target, "part", ["a", "b"])
    assert sorted(map(tuple, spark.read.parquet(target).select("id", "part").collect())) == [(3, "b"), (4, "c")]


def test_times_keep_their_wall_clock_in_any_zone(spark):
    from tessera.functions.times import normalize_time

    df = spark.createDataFrame([("2024-03-10 02:30:00",), ("2024-03-10 02:30:00\n",), ("2024-02-30 01:00:00",)], "t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found = [r.t for r in df.select(normalize_time("t", trim=False).alias("t")).collect()]
            assert found == ["2024-03-10 02:30:00", None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_extract_pages(spark):
    from tessera.operators.corpus import extract_pages

    # A made-up page with script text that looks like a closing tag.
    html = ('<html><head><title> Hi </title><script>var t="</p>";</script></head>'
            '<body><nav>Home</nav><p>First   para</p>\n\n<p>.......... </p>\n<p>Second</p></body></html>')
    pages = spark.createDataFrame([(1, "u", html)], "page_id bigint, url string, html string")
    got = [(r.title, r.para_id, r.text) for r in extract_pages(pages).orderBy("para_id").collect()]
    assert got == [("Hi", 0, "HomeFirst   para"), ("Hi", 1, "Second")]


def test_pages_are_parsed_few_at_a_time():
    import pyarrow as pa

    from tessera.operators import corpus

    # Pages made up for the test.
    html = [f"<title>t{i}</title><p>body {i}</p>" for i in range(150)] + [None]
    batch = pa.RecordBatch.from_arrays([pa.array(range(151)), pa.array(html)], ["page_id", "html"])
    found = list(corpus._pages_batches(iter([batch])))
    assert max(b.num_rows for b in found) <= corpus.PAGE_ROWS
    rows = [tuple(r.values()) for b in found for r in b.to_pylist()]
    assert rows == [(i, f"t{i}", f"body {i}") for i in range(150)] + [(150, "", "")]
