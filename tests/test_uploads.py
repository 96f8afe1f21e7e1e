"""Uploaded files: chunk store upkeep, encodings and appraisal workbooks."""

from __future__ import annotations

from tessera.plans import ingest


def _write(spark, base, rows):
    spark.createDataFrame(rows, "id long, name string, content binary").write.mode("overwrite").parquet(f"{base}/upload.parquet")


def test_chunk_store_follows_the_uploads(spark, tmp_path):
    base, target = str(tmp_path), str(tmp_path / "store")
    # Files made up for the test: two encodings, an empty one, a stub without a decoder and one without content.
    first = [(1, "a.txt", "one\ntwo".encode()), (2, "b.TXT", "物业费缴费通知".encode("gb18030")), (3, "c.txt", b""),
             (4, "d.pdf", b"%PDF"), (5, "e.txt", None)]
    _write(spark, base, first)
    found = {(r.id, r.chunk_id, r.title, r.content) for r in ingest.index_uploads(spark, base, target).collect()}
    assert found == {(1, 0, "a.txt", "one\ntwo"), (2, 0, "b.TXT", "物业费缴费通知"), (3, 0, "c.txt", "")}
    assert {r.id for r in spark.read.parquet(f"{target}-unreadable").collect()} == {4, 5}
    _write(spark, base, [(1, "a.txt", b"changed"), first[1], (6, "f.txt", b"new")])
    again = sorted(map(tuple, ingest.index_uploads(spark, base, target).collect()))
    assert again == sorted(map(tuple, ingest.index_uploads(spark, base).collect()))
    assert [r[3] for r in again] == ["changed", "物业费缴费通知", "new"]


def test_appraisals_load_once(spark, mid_dir, tmp_path):
    target = str(tmp_path / "appraisals")
    rows = ingest.appraisal_import(spark, mid_dir, target)
    assert rows.where("error IS NULL AND month IS NOT NULL AND name IS NOT NULL").count() > 0
    loaded = rows.inputFiles()
    assert ingest.appraisal_import(spark, mid_dir, target).inputFiles() == loaded


def test_text_uploads_are_decoded(spark, mid_dir):
    texts = ingest.transcode_text_files(spark, mid_dir)
    assert {"utf-8", "utf-8-sig", "gb18030"} <= {r.encoding for r in texts.collect()}
