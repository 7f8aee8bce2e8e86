"""Hand-sized cases: return guards, window boundaries, splits, rules, alignment."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickwise.operators import evaluation as E
from tickwise.operators import samples as M
from tickwise.operators import series as S
from tickwise.schemas import BARS, PREDICTIONS, SYMBOLS


def d(s):
    return dt.date.fromisoformat(s)


def bar(t, day, close):
    c = None if close is None else Decimal(close)
    return (t, d(day), c, c, c, c, Decimal(1), c)


EDGE_BARS = [
    bar("A", "2020-01-02", 100), bar("A", "2020-01-03", 110), bar("A", "2020-01-06", 99), bar("A", "2020-01-07", 99),
    bar("B", "2020-01-02", 10), bar("B", "2020-01-03", 0), bar("B", "2020-01-06", 5), bar("B", "2020-01-07", None),
    bar("B", "2020-01-08", 8),
    bar("C", "2020-01-06", -4), bar("C", "2020-01-07", 2),
    bar("D", "2020-01-03", 7),
]

# (ticker, dt) -> (trailing, forward)
EXPECTED = {
    ("A", "2020-01-02"): (None, 0.1), ("A", "2020-01-03"): (0.1, -0.1), ("A", "2020-01-06"): (-0.1, 0.0),
    ("A", "2020-01-07"): (0.0, None),
    ("B", "2020-01-02"): (None, None), ("B", "2020-01-03"): (-1.0, None), ("B", "2020-01-06"): (None, None),
    ("B", "2020-01-07"): (None, None), ("B", "2020-01-08"): (None, None),
    ("C", "2020-01-06"): (None, -1.5), ("C", "2020-01-07"): (None, None),
    ("D", "2020-01-03"): (None, None),
}


def approx(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-12)


@pytest.fixture(scope="module")
def edge(spark):
    # Duplicated and conflicting rows on top of the edge bars: an exact copy
    # counts once, a second different row for one key drops that key.
    extra = [bar("A", "2020-01-03", 110), bar("D", "2020-01-09", 1), bar("D", "2020-01-09", 2)]
    return spark.createDataFrame(EDGE_BARS + extra, BARS)


def test_trailing_and_forward_guards(edge):
    tr = {(r.ticker, r.dt.isoformat()): r.ret for r in S.trailing_returns(edge).collect()}
    fw = {(r.ticker, r.dt.isoformat()): r.ret for r in S.forward_returns(edge).collect()}
    assert set(tr) == set(EXPECTED) == set(fw)
    for k, (t, f) in EXPECTED.items():
        assert approx(tr[k], t), (k, tr[k], t)
        assert approx(fw[k], f), (k, fw[k], f)


def test_row_index_counts_remaining_rows(edge):
    idx = {(r.ticker, r.dt.isoformat()): r.idx for r in S.bar_positions(edge).collect()}
    assert idx[("A", "2020-01-07")] == 3 and idx[("B", "2020-01-08")] == 4 and idx[("D", "2020-01-03")] == 0


def test_history_filter_cutoff(spark, edge):
    symbols = spark.createDataFrame([(t, "member", None, None, None, None, None) for t in " A,B ,C,D".split(",")], SYMBOLS)
    rows = S.history_filter(edge, symbols, cutoff="2020-01-03").collect()
    by = {}
    for r in rows:
        by.setdefault(r.ticker, []).append(r)
    assert len(by["A"]) == 2 and len(by["B"]) == 3 and "C" not in by and "D" not in by


def test_select_range_is_exclusive(spark, edge):
    r = S.select_range(S.trailing_returns(edge), "2020-01-02", "2020-01-07").collect()
    assert {x.dt.isoformat() for x in r} == {"2020-01-03", "2020-01-06"}
    assert any(x.ticker == "A" and approx(x.ret, 0.1) for x in r)


def series_bars(spark, n_inside=4573):
    """A clean rising series with n_inside rows strictly inside the model range."""
    days = [d("1998-12-21")] + [d("1998-12-23") + dt.timedelta(days=i) for i in range(n_inside)] + [d("2017-02-28")]
    rows = [("S", day, None, None, None, Decimal(100 + (i % 7)), Decimal(1), None) for i, day in enumerate(days)]
    return spark.createDataFrame(rows, BARS)


def test_split_sizes_of_a_long_series(spark):
    sizes = {r.t: r for r in M.lookback_sample_sizes(series_bars(spark)).collect()}
    assert (sizes[1].samples, sizes[1].train, sizes[1].fitted, sizes[1].validation, sizes[1].test) == (4573, 3063, 2756, 307, 1510)
    assert (sizes[2].samples, sizes[2].train, sizes[2].test) == (4572, 3063, 1509)
    assert (sizes[5].samples, sizes[5].train, sizes[5].test) == (4569, 3063, 1506)


def test_windows_are_oldest_first_and_never_span_a_gap(spark):
    rows = [(t, d(day.replace("2020", "2010")), *rest) for t, day, *rest in
            [(r[0], r[1].isoformat(), *r[2:]) for r in EDGE_BARS]]
    w = {(r.ticker, r.dt.isoformat()): r.x for r in M.lookback_windows(spark.createDataFrame(rows, BARS), 2).collect()}
    x = w[("A", "2010-01-06")]
    assert abs(x[0][0] - 0.1) < 1e-6 and abs(x[1][0] + 0.1) < 1e-6
    assert not any(k[0] == "B" for k in w)


RULES_ROWS = [(0, 0.01, 0.002), (1, -0.02, -0.001), (2, 0.03, 0.0), (3, 0.01, 0.004), (4, -0.01, -0.003), (5, 0.02, 0.001)]


@pytest.fixture(scope="module")
def rules_pred(spark):
    rows = [("run", "X", d("2020-01-01") + dt.timedelta(days=i), i, "train", r, p) for i, r, p in RULES_ROWS]
    return spark.createDataFrame(rows, PREDICTIONS)


def test_trading_rules_and_curves(rules_pred):
    cur = sorted(E.profit_curves(rules_pred, "follow").collect(), key=lambda r: r.dt)
    assert [round(r.cum_actual, 9) for r in cur] == [0.01, -0.01, 0.02, 0.03, 0.02, 0.04]
    assert [round(r.cum_predict, 9) for r in cur] == [0.002, 0.001, 0.001, 0.005, 0.002, 0.003]
    assert [round(r.cum_profit, 9) for r in cur] == [0, -0.02, -0.05, -0.05, -0.06, -0.08]
    con = sorted(E.profit_curves(rules_pred, "contrarian").collect(), key=lambda r: r.dt)
    assert [round(r.cum_profit, 9) for r in con] == [0, 0.02, 0.05, 0.05, 0.06, 0.08]
    siz = sorted(E.profit_curves(rules_pred, "sized").collect(), key=lambda r: r.dt)
    assert [round(r.cum_profit, 9) for r in siz] == [0, 0.002, 0.002, 0.002, 0.005, 0.007]
    lag1 = E.sized_profit(rules_pred, size_lag=1).agg(F.sum("profit")).collect()[0][0]
    assert abs(lag1 - 0.017) < 1e-12
    mse = E.forecast_mse(rules_pred).collect()[0].mse
    assert abs(mse - 0.000295167) < 1e-9


def test_contrarian_is_minus_follow(rules_pred):
    s = E.profit_summary(rules_pred).collect()[0]
    assert s.total_contrarian == -s.total_follow


def test_positional_alignment_leaks_the_label(spark):
    # Lookback 2, trailing returns 1..5, forward returns 2..6, and a stand-in
    # model that forecasts the last value of its window.
    trail = [1.0, 2.0, 3.0, 4.0, 5.0]
    fwd = [2.0, 3.0, 4.0, 5.0, 6.0]
    rows = [("r", "X", d("2020-01-01") + dt.timedelta(days=i), i, "train", fwd[i], trail[i]) for i in range(1, 5)]
    pred = spark.createDataFrame(rows, PREDICTIONS)
    lookbacks = spark.createDataFrame([("r", 2)], "run_id string, lookback int")
    out = sorted(E.attach_predictions_positional(pred, lookbacks, [2]).collect(), key=lambda r: r.dt)
    assert [r.keyed_prediction for r in out] == [2.0, 3.0, 4.0, 5.0]
    assert [r.positional_prediction for r in out] == [3.0, 4.0, 5.0, None]
    assert all(r.positional_prediction == r.ret for r in out[:3])


def test_series_with_repeated_dates_are_left_out(spark, rules_pred):
    dup = spark.createDataFrame([("run", "Y", d("2020-01-01"), 0, "train", 0.1, 0.1)] * 2, PREDICTIONS)
    out = E.cumulative_curves(rules_pred.unionByName(dup))
    assert {r.ticker for r in out.collect()} == {"X"}


def test_results_do_not_depend_on_partitioning(spark, edge):
    a = sorted(S.trailing_returns(edge).collect())
    b = sorted(S.trailing_returns(edge.repartition(5)).collect())
    assert a == b


def test_feature_vectors_of_thousands_of_tickers(spark):
    n = 5000
    returns = spark.range(n * 4).selectExpr(
        "date_add(date'2020-01-01', cast(id div 5000 as int)) AS dt", "lpad(id % 5000, 5, '0') AS ticker", "cast(id % 5000 as double) AS ret"
    )
    layout = S.positions(returns)
    held = returns.where("cast(ticker AS int) % 7 = 3 AND dt < date'2020-01-04'")
    rows = S.feature_vectors(held, layout).collect()
    assert len(rows) == 3
    for r in rows:
        assert r.features == [float(i) if i % 7 == 3 else None for i in range(n)]
