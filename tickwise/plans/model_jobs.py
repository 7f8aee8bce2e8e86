"""Forecasting jobs over a folder of tables: linear runs, a yearly refitted backtest and fixed-weight scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import forecast as L
from tickwise.operators import samples as M
from tickwise.operators import series as S
from tickwise.sources import predictions_store as P
from tickwise.sources import quotes as Q
from tickwise.sources.tables import read_table, work_dir


def linear_experiment(spark: SparkSession, tables_dir: str, run_id: str = "linear_t05", steps: int = 5, fraction: float = 0.67, out_dir: str | None = None) -> DataFrame:
    """Fit a linear forecaster to each series, store its forecasts as a run and return them as read back."""
    root = f"{out_dir or work_dir(spark, 'experiment')}/predictions"
    P.write_predictions(spark, L.linear_run(read_table(spark, tables_dir, "bars"), run_id, steps, fraction), root)
    return P.read_predictions(spark, root).where(F.col("run_id") == run_id)


def trading_backtest(spark: SparkSession, tables_dir: str, steps: int = 5) -> DataFrame:
    """Yearly earnings of trading each landed series on a linear forecast that only knows earlier years."""
    return L.trading_backtest(Q.latest_quote_bars(read_table(spark, tables_dir, "quote_lines")), steps)


def predict_fixed_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every window of two returns with the one-unit model of known weights."""
    rows = M.with_history(S.with_returns(S.clean_bars(read_table(spark, tables_dir, "bars")), forward=None), 2)
    return rows.where(M.complete(F.col("hist"), 2, 2)).select("ticker", "dt", L.recurrent_forecast(F.col("hist")).alias("prediction"))


# DuckDB statement: the known one-unit model unrolled over two steps.

_HS = "least(greatest(0.2 * ({z}) + 0.5, 0.0), 1.0)"

PREDICT_FIXED_WEIGHTS_SQL = """
WITH clean AS (
  SELECT * FROM (SELECT DISTINCT ticker, dt, open, high, low, close, volume, adj_close FROM bars) d
  QUALIFY count(*) OVER (PARTITION BY ticker, dt) = 1
),
nb AS (
  SELECT ticker, dt, CAST(close AS DOUBLE) AS c, lag(CAST(close AS DOUBLE)) OVER w AS p
  FROM clean WINDOW w AS (PARTITION BY ticker ORDER BY dt)
),
tr AS (SELECT ticker, dt, CASE WHEN p > 0 THEN (c - p) / p END AS x2 FROM nb),
win AS (SELECT ticker, dt, lag(x2) OVER (PARTITION BY ticker ORDER BY dt) AS x1, x2 FROM tr),
s1 AS (
  SELECT *, """ + _HS.format(z="0.5 * x1") + """ AS i1, """ + _HS.format(z="0.4 * x1 + 1.0") + """ AS f1,
         tanh(0.3 * x1) AS g1, """ + _HS.format(z="0.2 * x1") + """ AS o1
  FROM win WHERE x1 IS NOT NULL AND x2 IS NOT NULL
),
h1 AS (SELECT *, i1 * g1 AS c1, o1 * tanh(i1 * g1) AS hh1 FROM s1),
s2 AS (
  SELECT *, """ + _HS.format(z="0.5 * x2 + 0.1 * hh1") + """ AS i2, """ + _HS.format(z="0.4 * x2 + 1.0 + 0.2 * hh1") + """ AS f2,
         tanh(0.3 * x2 + 0.3 * hh1) AS g2, """ + _HS.format(z="0.2 * x2 + 0.4 * hh1") + """ AS o2
  FROM h1
)
SELECT ticker, dt, 2.0 * (o2 * tanh(f2 * c1 + i2 * g2)) + 0.1 AS prediction FROM s2"""
