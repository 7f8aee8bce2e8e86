"""Exact duplicates: one row stays of all texts that are equal after lower-casing A-Z."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import LOWER, UPPER, read_corpus

#: What the query returns, as a DuckDB statement over the ``documents`` table.
EXACT_DUPLICATES_SQL = """
WITH folded AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
  FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(body) AS text_sha256
FROM folded
WINDOW same AS (PARTITION BY body)
"""


def folded(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character as it is; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """Map every document to the one that stays of its group of equal texts.

    Texts are grouped by a 128-bit content hash together with their bytes, so
    two texts that share a hash still form two groups. Copies collapse before
    the shuffle, so a text that a third of the corpus repeats crosses the
    network once per map task, not once per copy.

    Returns ``id_col, keep_id, group_size, kept, text_sha256`` for each row.
    ``keep`` says whether the ``smallest`` or ``largest`` id of a group stays.
    Null and empty texts are equal. Rows that repeat an id are all kept if
    that id stays. Other columns are ignored; an empty table gives no rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    stays = F.min if keep == "smallest" else F.max
    body = docs.select(F.col(id_col).alias("_id"), folded(F.col(text_col)).alias("_body"))
    digests = [F.unhex(F.md5("_body")).alias("_hash"), F.unhex(F.sha2("_body", 256)).alias("_sha")]
    groups = (
        body.groupBy(F.unhex(F.md5("_body")).alias("_hash"), "_body")
        .agg(stays("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(*digests, "keep_id", "group_size")
    )
    return body.select("_id", *digests).join(groups, ["_hash", "_sha"]).select(
        F.col("_id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("_sha")).alias("text_sha256"),
    )


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the row that stays of its group: the newest, by largest id."""
    return exact_duplicates(read_corpus(spark, tables_dir), keep="largest")
