"""A stored bar table that can be merged into by (ticker, dt) in place.

The table is parquet partitioned by ``bucket = pmod(xxhash64(ticker), N)``.
A merge touches only the buckets of the incoming tickers: the stored rows of
those buckets are read (partition pruning), combined with the incoming rows
and stored as a change under ``_changes`` in the table's folder. The change then
replaces exactly those partitions and is removed. Other buckets are not read or
rewritten. A merge that stops while it replaces partitions is completed from its
stored change by the next merge, so no stored bar is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators.series import clean_bars
from tickwise.schemas import BAR_VALUES
from tickwise.sources.tables import file_system

BUCKETS = 64
#: For tables that many small merges go into: a bucket holds few tickers besides those of a merge.
NARROW_BUCKETS = 32768
ORDER_COLUMNS = ["fetched_at", "file_name", "line_no"]


def bucket_of(ticker: Column, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(ticker), F.lit(int(buckets))).cast("int")


def write_bar_table(df: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Replace the table at ``path`` with ``df``, partitioned by ticker bucket."""
    dealt = df.withColumn("bucket", bucket_of(F.col("ticker"), buckets)).repartition("bucket")  # one file per bucket
    dealt.write.mode("overwrite").partitionBy("bucket").parquet(path)


def read_bar_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def conflicting_keys(stored: DataFrame) -> DataFrame:
    """(ticker, dt) keys of stored bars that carry more than one distinct row."""
    d = stored.select("ticker", "dt", *BAR_VALUES).distinct()
    return d.groupBy("ticker", "dt").agg(F.count(F.lit(1)).alias("n_variants")).where(F.col("n_variants") > 1)


def upsert(stored: DataFrame | None, landed: DataFrame) -> DataFrame:
    """Landed bars replace stored ones by (ticker, dt); ``source`` says which won.

    Stored rows are cleaned first (identical rows once, conflicting keys
    dropped). A full outer equi-join on the key keeps every key of either side.
    """
    l = landed.select("ticker", "dt", F.struct(*BAR_VALUES).alias("l"))
    if stored is None:
        return l.select("ticker", "dt", *[F.col(f"l.{v}").alias(v) for v in BAR_VALUES], F.lit("landing").alias("source"))
    s = clean_bars(stored.select("ticker", "dt", *BAR_VALUES)).select(
        "ticker", "dt", F.struct(*BAR_VALUES).alias("s")
    )
    j = s.join(l, ["ticker", "dt"], "full_outer")
    from_landing = F.col("l").isNotNull()
    return j.select(
        "ticker", "dt",
        *[F.when(from_landing, F.col(f"l.{v}")).otherwise(F.col(f"s.{v}")).alias(v) for v in BAR_VALUES],
        F.when(from_landing, "landing").otherwise("stored").alias("source"),
    )


def newest(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Per (ticker, dt) keep the row of the latest download of either side.

    Both sides carry the winning line's fetched_at, file_name and line_no; the
    same preference as within one batch decides between them, so a late file
    never overwrites a newer download and replaying a batch changes nothing.
    """
    cols = ["ticker", "dt", *BAR_VALUES, "fetch_id", *ORDER_COLUMNS]
    both = incoming.select(*cols)
    if existing is not None:
        both = existing.select(*cols).unionByName(both)
    order = F.struct(F.col("fetched_at"), F.col("file_name"), (-F.col("line_no")).alias("neg_line_no"), *[F.col(c) for c in cols[2:9]])
    by_key = Window.partitionBy("ticker", "dt").orderBy(order)  # a key has one row a side
    return both.withColumn("_last", F.lead(F.lit(True), 1, False).over(by_key)).where("NOT _last").drop("_last")


def publish(change: DataFrame, path: str) -> None:
    """Replace the partitions of ``path`` that ``change`` has rows for, each with one file."""
    change.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)


def finish_stopped_merges(spark: SparkSession, path: str) -> None:
    """Publish changes that an earlier merge stored in full and did not get to publish in full.

    They stay where they are, marked as done: only the merge that made a change removes it.
    """
    folder, fs = file_system(spark, f"{path}/_changes")
    for status in fs.listStatus(folder) if fs.exists(folder) else []:
        change = f"{path}/_changes/{status.getPath().getName()}"
        stored, done = (file_system(spark, f"{change}/{mark}")[0] for mark in ("_SUCCESS", "_PUBLISHED"))
        if fs.exists(stored) and not fs.exists(done):
            publish(spark.read.parquet(change), path)
            fs.create(done, True).close()


def read_buckets(spark: SparkSession, path: str, buckets: list[int]) -> DataFrame | None:
    """Stored rows of these buckets, or None if there are none; no other bucket's folder is looked at."""
    new_path, (_, fs) = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, file_system(spark, path)
    held = [f for b in buckets if fs.exists(new_path(f := f"{path}/bucket={b}"))]
    return spark.read.option("basePath", path).parquet(*held) if held else None


def merge_into(spark: SparkSession, path: str, incoming: DataFrame, combine, buckets: int = BUCKETS) -> DataFrame:
    """Merge ``incoming`` into the bucketed table at ``path`` in place.

    ``combine(stored_rows_of_touched_buckets, incoming)`` returns the new rows
    of the touched buckets. Returns the table's rows in the touched buckets, as
    they are when read. The stored change is removed once it is published.
    """
    finish_stopped_merges(spark, path)
    inc = incoming.persist()  # read twice, and costly to compute from raw lines
    try:
        touched = [r["bucket"] for r in inc.select(bucket_of(F.col("ticker"), buckets).alias("bucket")).distinct().collect()]  # at most ``buckets`` numbers
        if not touched:
            return inc.withColumn("bucket", F.lit(0)).limit(0)
        stored = read_buckets(spark, path, touched)
        change = f"{path}/_changes/{uuid.uuid4().hex}"
        combine(stored, inc).withColumn("bucket", bucket_of(F.col("ticker"), buckets)).write.parquet(change)
    finally:
        inc.unpersist()
    publish(spark.read.parquet(change), path)
    made, fs = file_system(spark, change)
    fs.delete(made, True)
    return read_buckets(spark, path, touched)


def create_bar_table(stored: DataFrame, path: str, buckets: int = BUCKETS, report_path: str | None = None) -> DataFrame:
    """Create a mergeable bar table at ``path`` from a raw bar DataFrame.

    The table holds one row per (ticker, dt): identical rows count once and
    keys that carry conflicting rows are dropped. Those dropped keys are
    written to ``report_path`` when given, and returned.
    """
    conflicts = conflicting_keys(stored)
    if report_path is not None:
        conflicts.write.mode("overwrite").parquet(report_path)
    clean = clean_bars(stored.select("ticker", "dt", *BAR_VALUES)).withColumn("source", F.lit("stored"))
    write_bar_table(clean, path, buckets)
    return conflicts
