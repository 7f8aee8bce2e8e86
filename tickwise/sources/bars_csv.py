"""Headerless eight-field bar text files: ticker, date and six prices.

This is the bulk-load format of the original pipeline: comma separated, no
header and no quoting, NULL written as ``\\N``, numbers in plain notation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.schemas import BARS, BAR_VALUES

NULL_TOKEN = "\\N"


def bar_lines(bars: DataFrame) -> DataFrame:
    """Each bar as one text line; decimals keep their six places."""
    fields = [F.col("ticker"), F.date_format("dt", "yyyy-MM-dd")] + [
        F.col(v).cast("decimal(24,6)").cast("string") for v in BAR_VALUES
    ]
    return bars.select(F.concat_ws(",", *[F.coalesce(f, F.lit(NULL_TOKEN)) for f in fields]).alias("line"))


def write_bars_csv(bars: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write bars to a folder of text files; ``mode`` is overwrite or append."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    bar_lines(bars).write.mode(mode).text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_bars_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load a bar text folder with the declared schema, failing on any bad row.

    FAILFAST makes the first line that does not fit the schema (field count,
    date or number) abort the job, so a load built on it commits nothing.
    """
    return (
        spark.read.schema(BARS)
        .option("mode", "FAILFAST")
        .option("columnPruning", "false")  # else columns that a query leaves out go unchecked
        .option("nullValue", NULL_TOKEN)
        .option("header", "false")
        .option("quote", "\u0000")
        .option("dateFormat", "yyyy-MM-dd")
        .option("enforceSchema", "true")
        .csv(path)
    )
