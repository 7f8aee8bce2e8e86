"""Forecasts from lookback returns, as column arithmetic and one linear fit per group.

The fit needs only sums of products, so a series' samples are added up where they
lie and a few numbers per group cross the network. One small system of equations
per group is then solved.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.samples import complete, split_of, with_history
from tickwise.operators.series import by_ticker, labelled_rows

#: Least share of a feature's variation that the other features must leave unexplained, or a fit is not determined.
LEAST_OWN_SHARE = 1e-9


def product_sums(values: Sequence[Column], counted: Column) -> list[Column]:
    """Aggregates of all pairwise products of 1 and ``values`` over the ``counted`` rows, named ``m0, m1, ...``."""
    pairs = combinations_with_replacement([F.lit(1.0), *values], 2)
    return [F.coalesce(F.sum(F.when(counted, a * b)), F.lit(0.0)).alias(f"m{k}") for k, (a, b) in enumerate(pairs)]


def sum_columns(steps: int) -> list[str]:
    """Names of the aggregates of ``product_sums`` over ``steps`` features and a label."""
    return [f"m{k}" for k in range((steps + 2) * (steps + 3) // 2)]


def solve_least_squares(sums: np.ndarray, steps: int) -> np.ndarray | None:
    """Intercept and weights with the least squared error, or None if the sums do not determine them."""
    products = np.zeros((steps + 2, steps + 2))
    products[np.triu_indices(steps + 2)] = sums
    n, totals = products[0, 0], products[0, 1:]
    if n <= steps:
        return None
    spread = np.triu(products[1:, 1:]) + np.triu(products[1:, 1:], 1).T - np.outer(totals, totals) / n
    scale = np.sqrt(np.diag(spread)[:steps].clip(0))
    if not (scale > 1e-12 * np.sqrt(np.diag(products)[1:-1] + 1e-300)).all():
        return None
    related = spread[:steps, :steps] / np.outer(scale, scale)
    if np.linalg.eigvalsh(related)[0] < LEAST_OWN_SHARE:
        return None
    weights = np.linalg.solve(related, spread[:steps, steps] / scale) / scale
    return np.array([(totals[steps] - weights @ totals[:steps]) / n, *weights])


def coefficients(sums: DataFrame, steps: int) -> DataFrame:
    """Replace the columns of ``product_sums`` by ``weights array<double>``, the intercept first; undetermined groups go."""

    @F.pandas_udf("array<double>")
    def solved(moments: pd.Series) -> pd.Series:
        return pd.Series([solve_least_squares(np.array(m), steps) for m in moments], dtype=object)

    names = sum_columns(steps)
    return sums.withColumn("weights", solved(F.array(*names))).drop(*names).where("weights IS NOT NULL")


def linear_forecast(weights: Column, hist: Column) -> Column:
    """Intercept plus weighted returns."""
    parts = F.zip_with(F.slice(weights, 2, F.size(hist)), hist, lambda w, x: w * x)
    return F.aggregate(parts, weights[0], lambda total, part: total + part)


def linear_run(bars: DataFrame, run_id: str, steps: int = 5, fraction: float = 0.67) -> DataFrame:
    """Fit each ticker's next-day return to its last ``steps`` returns and forecast every sample.

    Each ticker has its own coefficients, fitted to its train samples alone. Returns
    ``run_id, ticker, dt, idx, split, ret, prediction``, train and test samples alike.
    Tickers whose train samples do not determine the coefficients have no rows.
    """
    rows = with_history(labelled_rows(bars, None, None), steps)
    samples = rows.where(complete(F.col("hist"), steps, steps) & F.col("fwd").isNotNull()).select(
        "ticker", "dt", "idx", "hist", F.col("fwd").alias("ret"), split_of(F.col("idx"), F.col("n"), steps, fraction).alias("split")
    )
    values = [*(F.col("hist")[k] for k in range(steps)), F.col("ret")]
    fitted = coefficients(samples.groupBy("ticker").agg(*product_sums(values, F.col("split") == "train")), steps)
    return samples.join(fitted, "ticker").select(
        F.lit(run_id).alias("run_id"), "ticker", "dt", "idx", "split", "ret", linear_forecast(F.col("weights"), F.col("hist")).alias("prediction")
    )


def trading_backtest(bars: DataFrame, steps: int = 5) -> DataFrame:
    """What following a linear forecast would have earned, refitted each year on what was known before it.

    For a ticker and year, the fit covers all samples whose next bar lies in an
    earlier year. The sums of each year are added up over the years before, so
    no sample is read twice. A position is taken by the sign of the forecast at the
    previous bar. Returns ``ticker, year, n, hold_return, follow_profit`` for years
    with forecasts.
    """
    w = by_ticker()
    rows = with_history(labelled_rows(bars, None, None), steps).withColumns({
        "year": F.year("dt"),
        "known_in": F.year(F.lead("dt").over(w)),
        "sample": complete(F.col("hist"), steps, steps) & F.col("fwd").isNotNull(),
    })
    values = [*(F.col("hist")[k] for k in range(steps)), F.col("fwd")]
    names = sum_columns(steps)
    learned = rows.where("sample").groupBy("ticker", F.col("known_in").alias("year")).agg(*product_sums(values, F.lit(True)))
    asked = rows.where("sample").select("ticker", "year").distinct().select("*", *[F.lit(0.0).alias(m) for m in names])
    yearly = learned.unionByName(asked).groupBy("ticker", "year").agg(*[F.sum(m).alias(m) for m in names])
    before = Window.partitionBy("ticker").orderBy("year").rangeBetween(Window.unboundedPreceding, -1)
    known = yearly.select("ticker", "year", *[F.coalesce(F.sum(m).over(before), F.lit(0.0)).alias(m) for m in names])
    scored = rows.join(coefficients(known, steps), ["ticker", "year"], "left")
    scored = scored.withColumn("forecast", F.when(F.col("sample"), linear_forecast(F.col("weights"), F.col("hist"))))
    side = F.coalesce(F.signum(F.lag("forecast").over(w)), F.lit(0.0))
    return scored.withColumn("profit", side * F.col("fwd")).where("forecast IS NOT NULL").groupBy("ticker", "year").agg(
        F.count(F.lit(1)).alias("n"), F.sum("fwd").alias("hold_return"), F.sum("profit").alias("follow_profit")
    )


def hard_sigmoid(z: Column) -> Column:
    return F.least(F.greatest(0.2 * z + 0.5, F.lit(0.0)), F.lit(1.0))


def recurrent_forecast(hist: Column) -> Column:
    """Forecast of a one-unit recurrent (LSTM) model of known weights, for checking a scoring path exactly.

    Each step x updates the cell c and the output h, both 0 at first.
    """

    def cell(state: Column, x: Column) -> Column:
        h, c = state["h"], state["c"]
        return hard_sigmoid(0.4 * x + 0.2 * h + 1.0) * c + hard_sigmoid(0.5 * x + 0.1 * h) * F.tanh(0.3 * x + 0.3 * h)

    def step(state: Column, x: Column) -> Column:
        c = cell(state, x)
        return F.struct((hard_sigmoid(0.2 * x + 0.4 * state["h"]) * F.tanh(c)).alias("h"), c.alias("c"))

    return F.aggregate(hist, F.struct(F.lit(0.0).alias("h"), F.lit(0.0).alias("c")), step, lambda state: 2.0 * state["h"] + 0.1)
