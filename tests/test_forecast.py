"""Linear forecasts against a dense least-squares fit of each series."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import data_dir
from tickwise.operators import forecast, samples, series
from tickwise.plans import model_jobs
from tickwise.sources.quotes import latest_quote_bars
from tickwise.sources.tables import read_table


def fitted(x, y):
    """Intercept and weights, or None where they are not determined."""
    a = np.column_stack([np.ones(len(x)), np.array(x).reshape(len(x), -1)])
    return np.linalg.lstsq(a, np.array(y), rcond=None)[0] if len(x) > 5 and np.linalg.matrix_rank(a) == a.shape[1] else None


def forecast_of(weights, x):
    return float(weights[0] + np.dot(weights[1:], x))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_linear_run_is_the_least_squares_fit(spark, folder):
    bars = read_table(spark, data_dir(folder), "bars")
    found = model_jobs.linear_experiment(spark, data_dir(folder)).toPandas()
    rows = samples.with_history(series.labelled_rows(bars, None, None), 5).toPandas()
    rows = rows[np.array([not np.isnan(np.array(h, float)).any() for h in rows["hist"]]) & rows.fwd.notna()]
    assert len(found) > 1000 and set(found.run_id) == {"linear_t05"}
    for ticker, own in rows.groupby("ticker"):
        train = own[own.idx - 4 < np.floor(own.n * 0.67)]
        weights = fitted(train["hist"].tolist(), train.fwd.tolist())
        got = found[found.ticker == ticker].sort_values("dt")
        if weights is None:
            assert got.empty
            continue
        own = own.sort_values("dt")
        assert got.dt.tolist() == own.dt.tolist() and np.allclose(got.ret, own.fwd, rtol=0, atol=0)
        assert np.allclose(got.prediction, [forecast_of(weights, x) for x in own["hist"]], atol=1e-9)
        assert (got.split == "train").sum() == len(train)
        assert abs((got.ret - got.prediction)[got.split == "train"].mean()) < 1e-12


def test_backtest_knows_only_earlier_years(spark):
    found = {(r.ticker, r.year): r for r in model_jobs.trading_backtest(spark, data_dir("odd")).collect()}
    bars = latest_quote_bars(read_table(spark, data_dir("odd"), "quote_lines"))
    rows = series.with_returns(series.clean_bars(bars)).select("ticker", "dt", "trail", "fwd").orderBy("ticker", "dt").toPandas()
    want = {}
    for ticker, own in rows.groupby("ticker"):
        dt, trail, fwd = own.dt.tolist(), own.trail.tolist(), own.fwd.tolist()
        known = [(i, trail[i - 4:i + 1]) for i in range(4, len(dt)) if not np.isnan([*trail[i - 4:i + 1], fwd[i]]).any()]
        guess, by_year = {}, defaultdict(list)
        for year in sorted({dt[i].year for i, _ in known}):
            past = [(x, fwd[i]) for i, x in known if dt[i + 1].year < year]
            weights = fitted([x for x, _ in past], [y for _, y in past]) if past else None
            for i, x in known:
                if dt[i].year == year and weights is not None:
                    guess[i] = forecast_of(weights, x)
                    by_year[year].append(i)
        for year, at in by_year.items():
            want[ticker, year] = (len(at), sum(fwd[i] for i in at), sum(np.sign(guess.get(i - 1, 0)) * fwd[i] for i in at))
    assert found.keys() == want.keys() and len(want) > 20
    for key, (n, hold, profit) in want.items():
        assert found[key].n == n and np.allclose([found[key].hold_return, found[key].follow_profit], [hold, profit], atol=1e-9), key


def test_undetermined_fits_are_left_out():
    x = np.arange(20.0)
    for features in ([x, 2 * x], [x, np.ones(20)], [x[:2], x[:2] ** 2]):
        z = np.column_stack([np.ones(len(features[0])), *features, features[0]])
        assert forecast.solve_least_squares((z.T @ z)[np.triu_indices(4)], 2) is None
    z = np.column_stack([np.ones(20), x, x**2, 3 + x - 2 * x**2])
    assert np.allclose(forecast.solve_least_squares((z.T @ z)[np.triu_indices(4)], 2), [3, 1, -2])


def test_known_window_scores_as_documented(spark):
    row = spark.range(1).select(forecast.recurrent_forecast(F.array(F.lit(0.5), F.lit(-0.25))).alias("p")).first()
    assert abs(row.p - 0.125884437) < 1e-9
