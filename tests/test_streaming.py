"""Streaming ingest: restart from the checkpoint, late files, same result as batch."""

import datetime as dt
import shutil
from pathlib import Path

import pytest

from tickwise.schemas import QUOTE_LINES
from tickwise.sources import bar_table as B
from tickwise.sources import quotes as Q
from tickwise.streaming import quote_stream as QS

T0 = dt.datetime(2017, 1, 20, 8, 0, 0)
NEW = "landing/ABC/20170110T000000_0000000000000002.csv"
OLD = "landing/ABC/20170103T000000_0000000000000001.csv"


def test_restart_and_late_file_match_batch(spark, tmp_path):
    first = [
        (NEW, 2, 0, "Date,Open,High,Low,Close,Volume,Adj Close", T0),
        (NEW, 2, 1, "2020-01-03,1,1,1,4.0,1,4.0", T0),
        (NEW, 2, 2, "2020-01-02,1,1,1,2.0,1,2.0", T0),
    ]
    # The older download lands later and must not overwrite the newer one.
    late = [
        (OLD, 1, 0, "Date,Open,High,Low,Close,Volume,Adj Close\r", T0 + dt.timedelta(days=3)),
        (OLD, 1, 1, "2020-01-02,1,1,1,1.0,1,1.0\r", T0 + dt.timedelta(days=3)),
        (OLD, 1, 2, "2020-01-01,1,1,1,0.5,1,0.5\r", T0 + dt.timedelta(days=3)),
        (OLD, 1, 3, "2019-12-31,1,1,1,null,1,0.5\r", T0 + dt.timedelta(days=3)),
    ]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    paths = dict(bars_path=f"{out}/bars", checkpoint_path=f"{out}/ckpt", quarantine_path=f"{out}/q", returns_path=f"{out}/ret")
    spark.createDataFrame(first, QUOTE_LINES).coalesce(1).write.mode("append").parquet(landing)
    QS.start_quote_stream(spark, QS.read_quote_stream(spark, landing), **paths).awaitTermination()
    assert QS.stream_bars(spark, paths["bars_path"]).count() == 2

    spark.createDataFrame(late, QUOTE_LINES).coalesce(1).write.mode("append").parquet(landing)
    QS.start_quote_stream(spark, QS.read_quote_stream(spark, landing), **paths).awaitTermination()

    everything = spark.createDataFrame(first + late, QUOTE_LINES)
    want = sorted(Q.latest_quote_bars(everything).collect())
    got = sorted(QS.stream_bars(spark, paths["bars_path"]).collect())
    assert got == want
    closes = {r.dt.isoformat(): float(r.close) for r in got}
    assert closes == {"2020-01-01": 0.5, "2020-01-02": 2.0, "2020-01-03": 4.0}
    rets = {r.dt.isoformat(): r.ret for r in QS.stream_returns(spark, paths["returns_path"]).collect()}
    assert rets["2020-01-01"] is None and abs(rets["2020-01-02"] - 3.0) < 1e-12 and abs(rets["2020-01-03"] - 1.0) < 1e-12
    assert spark.read.parquet(paths["quarantine_path"]).count() == 1


@pytest.mark.parametrize("stop_at", [1, 2])
def test_a_merge_stopped_while_publishing_loses_no_bars(spark, tmp_path, monkeypatch, stop_at):
    # Batch 1 brings January 1 and 2, batch 2 only January 3 of the same ticker.
    batches = [
        [(OLD, 1, 0, "2020-01-01,1,1,1,1.0,1,1.0", T0), (OLD, 1, 1, "2020-01-02,1,1,1,2.0,1,2.0", T0)],
        [(NEW, 2, 0, "2020-01-03,1,1,1,4.0,1,4.0", T0)],
    ]
    landing, out = str(tmp_path / "landing"), tmp_path / "out"
    paths = dict(bars_path=f"{out}/bars", checkpoint_path=f"{out}/ckpt", quarantine_path=f"{out}/q", returns_path=f"{out}/ret")
    publish, calls = B.publish, []

    def stopping(change, path):
        calls.append(path)
        if len(calls) != stop_at:
            return publish(change, path)
        for old in Path(path).glob("bucket=*"):
            shutil.rmtree(old)
        (Path(path) / "bucket=0").mkdir()
        raise RuntimeError("stopped")

    monkeypatch.setattr(B, "publish", stopping)
    for number, rows in enumerate(batches, 1):
        spark.createDataFrame(rows, QUOTE_LINES).coalesce(1).write.mode("append").parquet(landing)
        if number == stop_at:
            with pytest.raises(Exception, match="stopped"):
                QS.start_quote_stream(spark, QS.read_quote_stream(spark, landing), **paths).awaitTermination()
        QS.start_quote_stream(spark, QS.read_quote_stream(spark, landing), **paths).awaitTermination()
    want = sorted(Q.latest_quote_bars(spark.createDataFrame(sum(batches, []), QUOTE_LINES)).collect())
    assert len(want) == 3
    assert sorted(QS.stream_bars(spark, paths["bars_path"]).collect()) == want
    assert QS.stream_returns(spark, paths["returns_path"]).count() == 3


def test_merges_leave_no_changes_behind(spark, tmp_path):
    path = str(tmp_path / "bars")
    for day in range(1, 7):
        lines = [(NEW, 2, day, f"2020-01-0{day},1,1,1,{day}.0,1,1.0", T0), (OLD.replace("ABC", f"T{day}"), 1, 0, "2020-01-01,1,1,1,1.0,1,1.0", T0)]
        incoming = Q.latest_quote_bars(spark.createDataFrame(lines, QUOTE_LINES), keep_order=True)
        merged = B.merge_into(spark, path, incoming, B.newest)
        assert merged.where("ticker = 'ABC'").count() == day
    assert B.read_bar_table(spark, path).count() == 12
    assert list(Path(path, "_changes").glob("[!.]*")) == []
    assert all(len(list(bucket.glob("*.parquet"))) == 1 for bucket in Path(path).glob("bucket=*"))
    empty = B.merge_into(spark, path, incoming.limit(0), B.newest)
    assert empty.count() == 0 and B.read_bar_table(spark, path).count() == 12


@pytest.mark.parametrize("table", ["bars", "returns"])
def test_a_download_rewrites_its_own_ticker_only(spark, tmp_path, table):
    def landed(tickers, stamp, close):
        return [(f"landing/{t}/{stamp}T000000_0000000000000001.csv", 1, 0, f"2020-01-01,1,1,1,{close},1,1.0", T0) for t in tickers]

    tickers, landing, out = [f"T{k}" for k in range(150)], str(tmp_path / "landing"), tmp_path / "out"
    paths = dict(bars_path=f"{out}/bars", checkpoint_path=f"{out}/ckpt", quarantine_path=f"{out}/q", returns_path=f"{out}/returns")
    files = []
    for rows, parts in ((landed(tickers, "20200102", 1.0), 3), (landed(tickers[:1], "20200103", 2.0), 1)):
        spark.createDataFrame(rows, QUOTE_LINES).repartition(parts).write.mode("append").parquet(landing)
        QS.start_quote_stream(spark, QS.read_quote_stream(spark, landing), **paths).awaitTermination()
        files.append(set((out / table).glob("bucket=*/*.parquet")))
    assert len(list((out / "q").glob("batch=*"))) == 2  # all that has landed is merged at once
    rewritten = spark.read.parquet(*map(str, files[1] - files[0]))
    assert [r.ticker for r in rewritten.collect()] == ["T0"]
    assert spark.read.parquet(str(out / table)).count() == 150
