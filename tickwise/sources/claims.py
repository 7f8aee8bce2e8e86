"""Places that only one of several writers can take.

A place is a folder. A writer prepares a folder of its own that holds a file named
after it and renames that folder to the place. File systems rename folders in one
step (HDFS, local disks, Azure and Google stores with hierarchical names) and
never onto a folder that holds something, so exactly one writer's file ends up
directly in the place. Plain object stores copy instead and give no such promise.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from tickwise.sources.tables import file_system


def holder(spark: SparkSession, place: str) -> str | None:
    """The name under which ``place`` was taken, or None while it is free."""
    folder, fs = file_system(spark, place)
    names = [s.getPath().getName() for s in fs.listStatus(folder) if s.isFile()] if fs.exists(folder) else []
    return next((n for n in names if not n.startswith(".")), None)


def claim(spark: SparkSession, place: str, name: str) -> bool:
    """Take ``place`` under ``name``; False if another writer has it."""
    if holder(spark, place) is not None:
        return False
    parent = place.rstrip("/").rpartition("/")[0]
    own, fs = file_system(spark, f"{parent}/_claim-{uuid.uuid4().hex}")
    fs.create(file_system(spark, f"{own}/{name}")[0], True).close()
    fs.rename(own, file_system(spark, place)[0])
    return holder(spark, place) == name
