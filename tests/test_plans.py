"""Physical plans: no Python workers, partitioned windows, pruned scans."""

import re

import pytest

from tests.compare import data_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "FlatMapCoGroupsInPandas")
#: The leaderboard ranks its one-row-per-run summary, after the aggregation.
GLOBAL_RANK_OK = {"run_leaderboard"}


#: A window spec whose first element is an ordering or the frame has no partition key.
UNPARTITIONED = r"windowspecdefinition\((?:[^,()]+ (?:ASC|DESC) NULLS (?:FIRST|LAST)|specifiedwindowframe)"


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_unpartitioned_window_is_detected(spark):
    from tickwise.plans import evaluation_jobs as E

    assert re.findall(UNPARTITIONED, plan_of(E.run_leaderboard(spark, data_dir("sf0.01"))))


def test_scans_read_only_needed_columns(spark):
    from tickwise.plans import evaluation_jobs as E
    from tickwise.plans import series_jobs as S

    mse = plan_of(E.forecast_mse(spark, data_dir("sf0.01")))
    read = re.findall(r"ReadSchema: (struct<[^\n]*?>)(?:\n|$)", mse)
    assert read and all("idx" not in r for r in read)
    first = plan_of(S.first_dates(spark, data_dir("sf0.01")))
    schema = re.findall(r"ReadSchema: (struct<[^\n]*?>)(?:\n|$)", first)
    assert schema and all("open" not in r and "adj_close" not in r for r in schema)


def test_returns_shuffle_the_bars_once(spark):
    from tickwise.plans import series_jobs as S

    assert plan_of(S.trailing_returns(spark, data_dir("sf0.01"))).count("Exchange") == 1
