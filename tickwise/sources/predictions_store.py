"""Prediction store: one folder per run, never overwritten.

Rows of runs that repeat a (run_id, ticker, dt) are refused, because two
models wrote the same run. The others are first written in full to a folder that
readers skip. Each run is then claimed, which only one writer can do, and its
folder moves to ``<root>/run_id=<id>`` in one step. So two writers of a run never
mix their rows, and readers never see part of a run. A writer that stops between
claim and move leaves a complete run behind, which the next writer moves.
Readers get partition pruning on run_id.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.returns import nan_to_null
from tickwise.operators.runs import rejected_runs
from tickwise.schemas import PREDICTIONS
from tickwise.sources.claims import claim, holder
from tickwise.sources.tables import file_system, work_dir

COLUMNS = [f.name for f in PREDICTIONS.fields]


def run_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """Run ids with a folder in ``path``, and the folders' names, in which Spark escapes special characters."""
    folder, fs = file_system(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()] if fs.exists(folder) else []
    return {unquote(n.removeprefix("run_id=")): n for n in names if n.startswith("run_id=")}


def move_claimed_run(spark: SparkSession, root: str, folder: str) -> None:
    """Move the rows of a claimed run to their place, unless that is done."""
    writer = holder(spark, f"{root}/_claims/{folder}")
    (source, fs), (target, _) = file_system(spark, f"{root}/_written/{writer}/{folder}"), file_system(spark, f"{root}/{folder}")
    if not fs.exists(target):
        fs.rename(source, target)


def write_predictions(spark: SparkSession, predictions: DataFrame, root: str) -> list[str]:
    """Store every accepted run in its own folder; returns the rejected run ids.

    Raises FileExistsError if an accepted run is already stored; then nothing is
    stored. If another writer takes one of the runs in the meantime, the error
    names it and the other runs are stored.
    """
    root = root.rstrip("/")
    for folder in run_folders(spark, f"{root}/_claims").values():
        move_claimed_run(spark, root, folder)
    scored = work_dir(spark, "predictions")  # forecasts can be costly: compute them once
    predictions.write.parquet(scored)
    predictions = spark.read.schema(predictions.schema).parquet(scored)
    rejected = [r["run_id"] for r in rejected_runs(predictions).collect()]
    refused = F.broadcast(spark.createDataFrame([(r,) for r in rejected], "run_id string"))  # dealt by run, a large run would meet in one task
    accepted = predictions.join(refused, "run_id", "left_anti").select(*COLUMNS)
    if clash := run_folders(spark, root).keys() & {r["run_id"] for r in accepted.select("run_id").distinct().collect()}:
        raise FileExistsError(f"prediction folders already exist for runs: {sorted(clash)}")
    writer = uuid.uuid4().hex
    accepted.withColumn("prediction", nan_to_null("prediction")).write.partitionBy("run_id").parquet(f"{root}/_written/{writer}")
    taken = []
    for run_id, folder in run_folders(spark, f"{root}/_written/{writer}").items():
        if claim(spark, f"{root}/_claims/{folder}", writer):
            move_claimed_run(spark, root, folder)
        else:
            taken.append(run_id)
    if taken:
        raise FileExistsError(f"another writer has stored the runs: {sorted(taken)}")
    return sorted(rejected)


def read_predictions(spark: SparkSession, root: str) -> DataFrame:
    """All stored runs, with the column order of the prediction table."""
    return spark.read.schema(PREDICTIONS).parquet(root).select(*COLUMNS)
