"""Pieces the corpus operators share: staged tables and gapless numbering."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import tickwise
from tickwise.sources.tables import work_dir

# Python workers need not have this package installed: its functions carry their code.
cloudpickle.register_pickle_by_value(tickwise)

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_corpus(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    Used where a result feeds several later steps: it is computed once, every
    executor can reach it, and a lost executor costs only its running tasks.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_keys(docs: DataFrame, unique: bool = False) -> tuple[DataFrame, int]:
    """``docs`` with a ``row_key`` that is never null, and the largest ``doc_id`` there is.

    The key is the ``doc_id``. Rows without one, and with ``unique`` also all rows
    that share one, are stored with unused numbers above the largest instead.
    """
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    own, columns = F.col("doc_id").isNotNull(), docs.columns
    last, missing = docs.agg(F.coalesce(F.max("doc_id"), F.lit(-1)), F.count_if(~own)).first()
    if unique:
        shared = staged(docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id", F.lit(True).alias("_shared")), "shared_ids")
        if not shared.isEmpty():
            docs, own, missing = docs.join(shared, "doc_id", "left"), own & F.col("_shared").isNull(), True
    keyed = docs.where(own).select(*columns, F.col("doc_id").alias("row_key"))
    if not missing:
        return keyed, last
    others = staged(docs.where(~own).select(*columns, F.monotonically_increasing_id().alias("_at")), "row_keys")
    part = F.shiftright("_at", 33).alias("_part")  # the upper bits number the partitions, the lower ones their rows
    sizes = others.groupBy(part).agg(F.count(F.lit(1)).alias("_rows"))
    starts = sizes.select("_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_start"))
    number = F.lit(last + 1) + F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return keyed.union(others.withColumn("_part", part).join(F.broadcast(starts), "_part").select(*columns, number.alias("row_key"))), last


def unit_hash(*cols: Column | str, seed: int = 0) -> Column:
    """A reproducible number in [0, 1) drawn from the values of ``cols``."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols]), 11)
    return bits / F.lit(float(1 << 53))


def number_within(df: DataFrame, groups: list[str], order: list[str], name: str, parts: int = 64) -> DataFrame:
    """Number the rows of each group from 0 without gaps, never sorting a whole group in one task.

    Rows are dealt to ``parts`` portions of their group by a hash of ``order``;
    a portion is sorted by ``order`` and starts where the portions before it
    end. ``df`` is read twice and should be a stored table. ``order`` must tell
    the rows of a group apart for the numbering to be reproducible.
    """
    dealt = df.withColumn("_portion", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    before = Window.partitionBy(*groups).orderBy("_portion").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(*groups, "_portion").agg(F.count(F.lit(1)).alias("_rows"))
        .select(*groups, "_portion", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    place = F.row_number().over(Window.partitionBy(*groups, "_portion").orderBy(*order)) - 1
    return (
        dealt.withColumn("_place", place).join(starts, [*groups, "_portion"])
        .withColumn(name, (F.col("_start") + F.col("_place")).cast("long"))
        .drop("_portion", "_place", "_start")
    )


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, most: int = 256) -> DataFrame:
    """Inner join of ``rows`` with the one row of ``groups`` that has their ``keys``, whatever the size of a group.

    ``size`` counts the rows of each group. Groups that hold over one in ``most``
    of all rows, of which there are fewer than ``most``, are broadcast; only the rows of
    the others are shuffled by key. ``groups`` is read several times and should
    be a stored table.
    """
    total = groups.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    heavy = groups.where(F.col(size) > total / most)
    rest = rows.join(F.broadcast(heavy.select(*keys)), keys, "left_anti").join(groups.where(F.col(size) <= total / most), keys)
    return rows.join(F.broadcast(heavy), keys).unionByName(rest)
