"""The stages in order on a small corpus."""

from __future__ import annotations

import os

import corpus_pipeline
from tessera.sources.tables import read_table


def test_stages_only_drop_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = read_table(spark, base, "documents")
    columns, left = docs.columns, docs.count()
    good = read_table(spark, base, "labels").where("quality = 1")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.join(good, "doc_id").count()
        docs = stage(spark, docs, base).cache()
        assert docs.columns == columns and 0 < docs.count() < left, name
        left = docs.count()
        if name in ("quality rules", "quality classifier"):
            assert docs.join(good, "doc_id").count() > 0.93 * before, name
    assert corpus_pipeline.run(spark, base).count() == left
