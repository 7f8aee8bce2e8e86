"""Landed files and bar text files on disk: scanning, round trips and failures."""

import datetime as dt
import os

import pytest

from tests.compare import data_dir
from tickwise.schemas import PREDICTIONS
from tickwise.sources import bars_csv as C
from tickwise.sources import quotes as Q
from tickwise.sources.predictions_store import read_predictions, write_predictions
from tickwise.sources.tables import read_table


def test_scan_landing_keeps_lines_and_positions(spark, tmp_path):
    root = tmp_path / "landing" / "ABC"
    root.mkdir(parents=True)
    name = "20170103T101500_00000000000000ff.csv"
    (root / name).write_bytes(b"Date,Open,High,Low,Close,Volume,Adj Close\r\n2020-01-03,1,1,1,2,5,2\r\n\r\n")
    other = tmp_path / "landing" / "X.Y"
    other.mkdir()
    (other / "20170104T000000_ffffffffffffffff.csv").write_text("Date,Open,High,Low,Close,Volume,Adj Close\n2020-01-02,1,1,1,1,5,1")
    lines = Q.scan_landing(spark, str(tmp_path / "landing"))
    rows = sorted((r.file_name, r.line_no, r.line, r.fetch_id) for r in lines.collect())
    assert rows == [
        ("landing/ABC/" + name, 0, "Date,Open,High,Low,Close,Volume,Adj Close\r", 255),
        ("landing/ABC/" + name, 1, "2020-01-03,1,1,1,2,5,2\r", 255),
        ("landing/ABC/" + name, 2, "\r", 255),
        ("landing/X.Y/20170104T000000_ffffffffffffffff.csv", 0, "Date,Open,High,Low,Close,Volume,Adj Close", -1),
        ("landing/X.Y/20170104T000000_ffffffffffffffff.csv", 1, "2020-01-02,1,1,1,1,5,1", -1),
    ]
    tagged = {r.file_name: (r.ticker, r.fetched_at) for r in Q.read_quote_files(lines).collect()}
    assert tagged["landing/ABC/" + name] == ("ABC", dt.datetime(2017, 1, 3, 10, 15, 0))
    bad = {r.line_no: r.reason for r in Q.quarantine_bad_quote_lines(lines).collect()}
    assert bad == {2: "empty"}


def test_bar_text_round_trip_and_append(spark, tmp_path):
    bars = read_table(spark, data_dir("odd"), "bars")
    path = str(tmp_path / "bars_text")
    C.write_bars_csv(bars, path)
    back = C.read_bars_csv(spark, path)
    def key(r):
        return tuple((v is None, str(v)) for v in r)

    assert sorted(back.collect(), key=key) == sorted(bars.collect(), key=key)
    C.write_bars_csv(bars.limit(3), path, mode="append")
    assert C.read_lines(spark, path).count() == bars.count() + 3
    C.write_bars_csv(bars.limit(2), path, mode="overwrite")
    assert C.read_lines(spark, path).count() == 2


def test_bad_row_fails_the_whole_load(spark, tmp_path):
    path = tmp_path / "bad"
    path.mkdir()
    # A deliberately broken file: the second line has seven fields only.
    (path / "part-0.txt").write_text("A,2020-01-02,1,1,1,1,1,1\nA,2020-01-03,1,1,1,1,1\n")
    with pytest.raises(Exception):
        C.read_bars_csv(spark, str(path)).collect()
    with pytest.raises(Exception):
        C.read_bars_csv(spark, str(path)).select("ticker").collect()
    assert os.path.exists(path / "part-0.txt")


@pytest.mark.parametrize("run_id", ["r01", "a:b"])
def test_stored_run_is_never_written_again(spark, tmp_path, run_id):
    rows = [(run_id, "A", dt.date(2020, 1, 2), 0, "train", 0.1, 0.2)]
    predictions = spark.createDataFrame(rows, PREDICTIONS)
    write_predictions(spark, predictions, str(tmp_path / "store"))
    with pytest.raises(FileExistsError):
        write_predictions(spark, predictions, str(tmp_path / "store"))
    assert read_predictions(spark, str(tmp_path / "store")).count() == 1
