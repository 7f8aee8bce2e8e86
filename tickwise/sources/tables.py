"""Reading a folder of tables and choosing where job output goes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickwise.schemas import TABLES


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema when known.

    Declaring the schema skips footer inference and pins types; the parquet
    scan still prunes columns and pushes filters.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def file_system(spark: SparkSession, path: str):
    """The path as Hadoop names it, and the file system that holds it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    When the session names none, a folder inside the SQL warehouse (Spark's
    own shared table location) is used and set as the checkpoint folder, so
    lineage cuts and job output land on storage every executor can reach.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tickwise_checkpoints"
        sc.setCheckpointDir(d)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/tickwise/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write a query result as a parquet table, replacing it by default."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
