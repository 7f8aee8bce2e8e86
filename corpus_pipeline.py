"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)``, works
on everything the step before it kept and is stored before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import read_corpus, staged, with_row_keys
from tickwise.llm.exact_dedup import exact_duplicates
from tickwise.llm.mixing import draw_mix, mix_sources
from tickwise.llm.near_dedup import near_duplicates
from tickwise.llm.packing import pack_documents, read_vocabulary
from tickwise.llm.quality_rules import judge_quality


def by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with ``doc_id`` and ``row_key`` swapped, so that operators tell all rows apart."""
    if "row_key" not in docs.columns:
        docs = with_row_keys(docs, unique=True)[0]
    return docs.withColumns({"doc_id": F.col("row_key"), "row_key": F.col("doc_id")})


def without_rejected(rows: DataFrame, judged: DataFrame, job: str) -> DataFrame:
    """The rows of ``by_row`` that ``judged(doc_id, kept)`` does not reject, with their own ids again."""
    return by_row(rows.join(staged(judged.where("NOT kept").select("doc_id"), job), "doc_id", "left_anti").select(*rows.columns))


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop short, repetitive and garbled documents."""
    rows = by_row(docs)
    labels = read_corpus(spark, tables_dir, "labels").select(F.col("doc_id").alias("row_key"), "quality")
    return without_rejected(rows, judge_quality(rows, labels.join(rows.select("row_key", "doc_id"), "row_key")), "rejected_quality")


def exact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of all that are equal but for the case of A-Z."""
    rows = by_row(docs)
    return without_rejected(rows, exact_duplicates(rows), "rejected_copies")


def near(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    rows = by_row(docs)
    return without_rejected(rows, near_duplicates(rows), "rejected_near_copies")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw sources to their target weights; a document drawn twice is two rows."""
    rows = by_row(docs)
    return by_row(draw_mix(rows, mix_sources(rows)))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the mix and place it in sequences of 2048 tokens."""
    return pack_documents(docs, read_vocabulary())


STAGES = [("quality", quality), ("exact", exact), ("near", near), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table of a folder."""
    docs = read_corpus(spark, tables_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"pipeline_{name}")
    return docs
