"""Stores under failures and competition: publishing in one step, one writer per run."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest

from tests.compare import data_dir
from tickwise.plans import series_jobs
from tickwise.schemas import PREDICTIONS
from tickwise.sources import predictions_store, published
from tickwise.sources.claims import claim, holder

NAMES = ["member_trailing", "fund_trailing", "fund_forward"]


def contents(spark, root):
    return {name: sorted(df.collect(), key=str) for name, df in published.read_published(spark, root, NAMES).items()}


@pytest.mark.parametrize("stop_at", [1, 2, 3])
def test_readers_keep_old_tables_when_a_build_stops(spark, tmp_path, monkeypatch, stop_at):
    """The second build, over other tables, stops after some of its three writes."""
    root = str(tmp_path / "returns")
    with pytest.raises(FileNotFoundError):
        published.read_published(spark, root, NAMES)
    series_jobs.build_return_tables(spark, data_dir("sf0.001"), root)
    old = contents(spark, root)
    written = []
    write = published.materialize

    def stopping(df, path, **how):
        if len(written) == stop_at:
            raise RuntimeError("stopped")
        write(df, path, **how)
        written.append(path)

    monkeypatch.setattr(published, "materialize", stopping)
    if stop_at == 3:  # all tables are written, but not yet published
        monkeypatch.setattr(published, "claim", lambda *args: 1 / 0)
    with pytest.raises((RuntimeError, ZeroDivisionError)):
        series_jobs.build_return_tables(spark, data_dir("odd"), root)
    assert contents(spark, root) == old
    monkeypatch.undo()
    series_jobs.build_return_tables(spark, data_dir("odd"), root)
    assert contents(spark, root) != old and len(published.numbers(spark, root)) == 2


def test_a_place_is_taken_once(spark, tmp_path):
    for round_ in range(5):
        place, start = f"{tmp_path}/places/{round_}", Barrier(8)

        def take(name):
            start.wait()
            return claim(spark, place, name)

        with ThreadPoolExecutor(8) as pool:
            won = dict(zip("abcdefgh", pool.map(take, "abcdefgh")))
        assert sum(won.values()) == 1 and won[holder(spark, place)]
        assert not claim(spark, place, "late")


def run_rows(spark, run_ids, value, days=40):
    rows = [(r, "A", dt.date(2020, 1, 1) + dt.timedelta(k), k, "train", 0.1, value) for r in run_ids for k in range(days)]
    return spark.createDataFrame(rows, PREDICTIONS)


def test_of_two_writers_one_stores_the_run(spark, tmp_path, monkeypatch):
    """Both writers find no stored run and have written their rows before either claims one."""
    root, ready, take = str(tmp_path / "store"), Barrier(2), predictions_store.claim
    monkeypatch.setattr(predictions_store, "claim", lambda *args: (ready.wait(), take(*args))[1])

    def store(value):
        try:
            predictions_store.write_predictions(spark, run_rows(spark, ["a:b"], value), root)
            return value
        except FileExistsError:
            return None

    with ThreadPoolExecutor(2) as pool:
        stored = [v for v in pool.map(store, (1.0, 2.0)) if v]
    found = predictions_store.read_predictions(spark, root).collect()
    assert len(stored) == 1 and len(found) == 40 and {r.prediction for r in found} == set(stored)


def test_a_claimed_run_is_completed_after_a_stop(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "store")
    with monkeypatch.context() as stopped:
        stopped.setattr(predictions_store, "move_claimed_run", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            predictions_store.write_predictions(spark, run_rows(spark, ["r1"], 1.0), root)
    with pytest.raises(FileExistsError):
        predictions_store.write_predictions(spark, run_rows(spark, ["r1"], 2.0), root)
    predictions_store.write_predictions(spark, run_rows(spark, ["r2"], 3.0), root)
    found = predictions_store.read_predictions(spark, root)
    assert sorted(map(tuple, found.groupBy("run_id").avg("prediction").collect())) == [("r1", 1.0), ("r2", 3.0)]


def test_a_large_run_is_not_gathered_in_one_task(spark, tmp_path):
    """Each file of the forecasts is stored by a task of its own, also if Spark takes the runs for too large to broadcast."""
    root, limits = str(tmp_path / "store"), {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.files.maxPartitionBytes": "100k"}
    before = {k: spark.conf.get(k) for k in limits}
    try:
        for k, v in limits.items():
            spark.conf.set(k, v)
        predictions_store.write_predictions(spark, run_rows(spark, ["r1"], 1.0).repartition(4), root)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(list((tmp_path / "store" / "run_id=r1").glob("*.parquet"))) == 4
    assert predictions_store.read_predictions(spark, root).count() == 40
