"""From raw documents to encoded training text, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns what is left of
``docs``; its result is written and read back before the next one starts.  The
first four return the columns of ``documents``, the last one digests of the
token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_pairs, decontamination, line_rules, ngram_join, passage_attention
from tessera.session import run_dir
from tessera.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that a host repeats; drop documents that fail the simple rules or hold little else."""
    return line_rules.kept_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from labelled documents, scores below a half."""
    model = passage_attention.document_quality(spark, sf_dir)
    return passage_attention.score_quality(docs, model, into="_score").where("_score >= 0.5").drop("_score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies: five-word shingles, similarity 0.8 or more."""
    return ngram_join.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more lies in benchmark passages."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left and decode it again."""
    return byte_pairs.round_trip(docs, byte_pairs.read_description(None, "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", drop_low_quality),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared folder."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
