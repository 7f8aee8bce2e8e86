"""Sets of tables that readers see change in one step.

Every version of a set is written in full to a folder of its own. Then one claim
under ``_published`` gives it the next number, and from that moment readers get
all its tables. A writer that stops earlier changes nothing for them, and a reader
that has opened a version keeps it: versions are never changed or removed here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickwise.sources.claims import claim, holder
from tickwise.sources.tables import file_system, materialize


def numbers(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the published versions under ``root``, oldest first."""
    folder, fs = file_system(spark, f"{root}/_published")
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(n) for n in names if n.isdigit())


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest published version under ``root``, or None before the first."""
    for number in reversed(numbers(spark, root)):
        if version := holder(spark, f"{root}/_published/{number}"):
            return f"{root}/{version}"
    return None


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> str:
    """Write all ``tables`` as one new version under ``root`` and make it the current one.

    Returns the version's folder. Of several writers that finish together, each
    gets a number of its own and the last number is current.
    """
    version = f"version-{uuid.uuid4().hex}"
    for name, df in tables.items():
        materialize(df, f"{root}/{version}/{name}", mode="errorifexists")
    number = max(numbers(spark, root), default=0) + 1
    while not claim(spark, f"{root}/_published/{number}", version):
        number += 1
    return f"{root}/{version}"


def read_published(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    """The tables ``names`` of the current version, all from the same one."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no tables are published under {root}")
    return {name: spark.read.parquet(f"{version}/{name}") for name in names}
