"""Quote line parsing: headers, malformed lines, strict mode and latest-wins."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.schemas import QUOTE_LINES
from tickwise.sources import quotes as Q

T0 = dt.datetime(2017, 1, 5, 12, 0, 0)


def lines(spark, rows):
    return spark.createDataFrame(rows, QUOTE_LINES)


def test_classification(spark):
    f = "landing/ABC/20170103T101500_00000000000000ff.csv"
    df = lines(spark, [
        (f, 255, 0, "Date,Open,High,Low,Close,Volume,Adj Close", T0),
        (f, 255, 1, "2020-01-02,10,11,9,10.5,1000,10.4", T0),
        (f, 255, 2, "Date,Open,High,Low,Close,Volume,Adj Close\r", T0),
        (f, 255, 3, "2020-01-03,10,11,9,10.5,1000", T0),
        (f, 255, 4, "2020-01-06,10,11,9,10.5,1000,10.4,1", T0),
        (f, 255, 5, "", T0),
        (f, 255, 6, "2020-01-07,10,11,9,null,1000,10.4", T0),
        (f, 255, 7, "2020-02-30,10,11,9,10,1000,10.4", T0),
        (f, 255, 8, "2020-01-08,-1,0,-2,-1.25,0,-1.25\r", T0),
    ])
    bars = {r.line_no: r for r in Q.parse_quote_lines(df).collect()}
    assert sorted(bars) == [1, 8]
    assert float(bars[1].close) == 10.5 and bars[1].ticker == "ABC"
    assert float(bars[8].close) == -1.25
    bad = {r.line_no: r.reason for r in Q.quarantine_bad_quote_lines(df).collect()}
    assert bad == {3: "field_count", 4: "field_count", 5: "empty", 6: "bad_number", 7: "bad_date"}


def test_strict_mode_fails_the_job(spark):
    f = "landing/ABC/20170103T101500_00000000000000ff.csv"
    df = lines(spark, [(f, 255, 0, "2020-01-02,10,11,9,x,1000,10.4", T0)])
    with pytest.raises(Exception, match="malformed quote line"):
        Q.parse_quote_lines(df, strict=True).collect()


def test_file_name_fields(spark):
    f = "landing/qzvf/20170218T053522_ffffffffffffffff.csv"
    r = Q.read_quote_files(lines(spark, [(f, -1, 0, "x", T0)])).collect()[0]
    assert r.ticker == "qzvf" and r.fetched_at == dt.datetime(2017, 2, 18, 5, 35, 22)
    assert spark.range(1).select(Q.fetch_id_of(F.lit("ffffffffffffffff")).alias("v")).collect()[0].v == -1


def test_latest_download_wins_whatever_the_landing_order(spark):
    old = "landing/ABC/20170103T000000_0000000000000001.csv"
    new = "landing/ABC/20170110T000000_0000000000000002.csv"
    df = lines(spark, [
        (new, 2, 0, "2020-01-02,1,1,1,2.0,1,2.0", T0),
        (old, 1, 0, "2020-01-02,1,1,1,1.0,1,1.0", T0 + dt.timedelta(days=9)),
        (old, 1, 1, "2020-01-03,1,1,1,3.0,1,3.0", T0 + dt.timedelta(days=9)),
    ])
    got = {r.dt.isoformat(): (float(r.close), r.fetch_id) for r in Q.latest_quote_bars(df).collect()}
    assert got == {"2020-01-02": (2.0, 2), "2020-01-03": (3.0, 1)}
    late = Q.late_landed_files(df).collect()
    assert [(r.file_name, r.n_newer_landed_before) for r in late] == [(old, 1)]


def test_late_files_of_a_ticker_downloaded_thousands_of_times(spark):
    n, rng = 4000, np.random.default_rng(5)
    fetched = rng.integers(0, 3000, n) * 60
    landed = fetched + rng.integers(-5, 2000, n) * 60
    start = dt.datetime(2017, 1, 3, tzinfo=dt.timezone.utc)
    names = [f"landing/A/{start + dt.timedelta(seconds=int(f)):%Y%m%dT%H%M%S}_{i:016x}.csv" for i, f in enumerate(fetched)]
    rows = [(name, i, 0, "", start + dt.timedelta(seconds=int(t))) for i, (name, t) in enumerate(zip(names, landed))]
    want = ((fetched[None, :] > fetched[:, None]) & (landed[None, :] < landed[:, None])).sum(axis=1)
    got = {r.file_name: r.n_newer_landed_before for r in Q.late_landed_files(spark.createDataFrame(rows, QUOTE_LINES)).collect()}
    assert got == {name: k for name, k in zip(names, want) if k}
