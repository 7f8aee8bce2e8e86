"""Reading bar or return tables, or query results, from a relational database.

The read is split into date ranges: ``partitionColumn`` on the date column with
the table's bounds, so each task fetches one contiguous range through its own
connection. Connection settings always come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    date_column: str = "dt",
    lower: str | None = None,
    upper: str | None = None,
    partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table`` (or the result of ``query``) split by ranges of ``date_column``.

    Give ``lower`` and ``upper`` (ISO dates) to split the read; without them it
    is a single range. A query is wrapped as a derived table so it can still be
    split by range.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    source = table if table is not None else f"({query}) q"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if lower is not None and upper is not None:
        reader = (
            reader.option("partitionColumn", date_column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", int(partitions))
        )
    return reader.load()


def write_table_jdbc(df: DataFrame, url: str, table: str, mode: str = "errorifexists", properties: dict | None = None) -> None:
    """Store a DataFrame as a database table; fails by default if it exists."""
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()
