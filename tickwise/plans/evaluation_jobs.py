"""Evaluation jobs over the stored prediction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import evaluation as E
from tickwise.operators import series as S
from tickwise.sources.tables import read_table


def _pred(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "predictions")


def cumulative_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.cumulative_curves(_pred(spark, tables_dir))


def follow_profit(spark: SparkSession, tables_dir: str, signal_lag: int = 1) -> DataFrame:
    return E.follow_profit(_pred(spark, tables_dir), signal_lag)


def contrarian_profit(spark: SparkSession, tables_dir: str, signal_lag: int = 1) -> DataFrame:
    return E.contrarian_profit(_pred(spark, tables_dir), signal_lag)


def sized_profit(spark: SparkSession, tables_dir: str, scale: float = 100.0, signal_lag: int = 1, size_lag: int = 0) -> DataFrame:
    return E.sized_profit(_pred(spark, tables_dir), scale, signal_lag, size_lag)


def profit_curves(spark: SparkSession, tables_dir: str, rule: str = "contrarian") -> DataFrame:
    return E.profit_curves(_pred(spark, tables_dir), rule)


def scatter_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.scatter_table(_pred(spark, tables_dir))


def curve_table(spark: SparkSession, tables_dir: str, rule: str | None = None) -> DataFrame:
    return E.curve_table(_pred(spark, tables_dir), rule)


def melt_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.melt_curves(_pred(spark, tables_dir))


def forecast_mse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.forecast_mse(_pred(spark, tables_dir))


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.forecast_accuracy(_pred(spark, tables_dir))


def direction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.direction_accuracy(_pred(spark, tables_dir))


def zero_forecast_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.zero_forecast_skill(_pred(spark, tables_dir))


def run_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.run_leaderboard(_pred(spark, tables_dir))


def profit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.profit_summary(_pred(spark, tables_dir))


def attach_predictions_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored forecasts beside the next-day return of the bar with the same key."""
    labels = S.forward_returns(read_table(spark, tables_dir, "bars")).withColumnRenamed("ret", "label")
    return E.attach_predictions_keyed(_pred(spark, tables_dir), labels)


def _lookbacks(spark: SparkSession, tables_dir: str):
    lb = E.single_lookbacks(read_table(spark, tables_dir, "run_specs"))
    distinct = [r["lookback"] for r in lb.select("lookback").distinct().collect() if r["lookback"] is not None]
    return lb, distinct


def attach_predictions_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    lb, distinct = _lookbacks(spark, tables_dir)
    return E.attach_predictions_positional(_pred(spark, tables_dir), lb, distinct)


def alignment_leak_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    lb, distinct = _lookbacks(spark, tables_dir)
    return E.alignment_leak_audit(_pred(spark, tables_dir), lb, distinct)


def run_evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart table with the cumulative profit of each rule the run lists."""
    specs = read_table(spark, tables_dir, "run_specs")
    rules = specs.groupBy("run_id").agg(F.array_distinct(F.flatten(F.collect_list("profit_rules"))).alias("rules"))
    return E.run_evaluation_report(_pred(spark, tables_dir), rules)


# DuckDB statements of the evaluation jobs.

SERIES_SQL = """
WITH p0 AS (
  SELECT run_id, ticker, dt, idx, split, ret,
         CASE WHEN isnan(prediction) THEN NULL ELSE prediction END AS prediction
  FROM predictions
),
p1 AS (SELECT *, count(*) OVER (PARTITION BY run_id, ticker, dt) AS k FROM p0),
p AS (SELECT * EXCLUDE (k) FROM p1 QUALIFY max(k) OVER (PARTITION BY run_id, ticker) = 1),
sig AS (
  SELECT *, coalesce(sign(lag(prediction) OVER w), 0) AS s
  FROM p WINDOW w AS (PARTITION BY run_id, ticker ORDER BY dt)
),
prof AS (
  SELECT *,
         CASE WHEN s <> 0 THEN s * ret ELSE 0.0 END AS follow,
         CASE WHEN s <> 0 THEN -s * ret ELSE 0.0 END AS contrarian,
         CASE WHEN s <> 0 THEN -s * ret * 100.0 * abs(prediction) ELSE 0.0 END AS sized
  FROM sig
),
cum AS (
  SELECT *,
         sum(ret) OVER c AS cum_actual, sum(prediction) OVER c AS cum_predict,
         sum(follow) OVER c AS cum_follow, sum(contrarian) OVER c AS cum_contrarian,
         sum(sized) OVER c AS cum_sized
  FROM prof WINDOW c AS (PARTITION BY run_id, ticker ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

CUMULATIVE_CURVES_SQL = SERIES_SQL + "\nSELECT run_id, ticker, dt, cum_actual, cum_predict FROM cum"
FOLLOW_PROFIT_SQL = SERIES_SQL + "\nSELECT run_id, ticker, dt, CAST(follow AS DOUBLE) AS profit FROM prof"
CONTRARIAN_PROFIT_SQL = SERIES_SQL + "\nSELECT run_id, ticker, dt, CAST(contrarian AS DOUBLE) AS profit FROM prof"
SIZED_PROFIT_SQL = SERIES_SQL + "\nSELECT run_id, ticker, dt, CAST(sized AS DOUBLE) AS profit FROM prof"
PROFIT_CURVES_SQL = SERIES_SQL + """
SELECT run_id, ticker, dt, cum_actual, cum_predict, cum_contrarian AS cum_profit FROM cum"""

SCATTER_TABLE_SQL = """
SELECT run_id, ticker, idx, ret, CASE WHEN isnan(prediction) THEN NULL ELSE prediction END AS prediction
FROM predictions ORDER BY run_id, ticker, idx"""

CURVE_TABLE_SQL = SERIES_SQL + """
SELECT run_id, ticker, dt, 'cum_actual' AS variable, cum_actual AS value FROM cum
UNION ALL SELECT run_id, ticker, dt, 'cum_predict', cum_predict FROM cum
ORDER BY run_id, ticker, dt, variable"""

MELT_CURVES_SQL = """
SELECT run_id, ticker, dt, 'ret' AS variable, ret AS value FROM predictions
UNION ALL
SELECT run_id, ticker, dt, 'prediction', CASE WHEN isnan(prediction) THEN NULL ELSE prediction END FROM predictions"""

SCORED_SQL = SERIES_SQL + """,
sc AS (SELECT * FROM p WHERE ret IS NOT NULL AND prediction IS NOT NULL)"""

FORECAST_MSE_SQL = SCORED_SQL + """
SELECT run_id, ticker, split, count(*) AS n, avg((ret - prediction) * (ret - prediction)) AS mse
FROM sc GROUP BY run_id, ticker, split"""

FORECAST_ACCURACY_SQL = SCORED_SQL + """
SELECT run_id, ticker, split, count(*) AS n,
       avg(CASE WHEN ret = round_even(prediction, 0) THEN 1.0 ELSE 0.0 END) AS accuracy
FROM sc GROUP BY run_id, ticker, split"""

DIRECTION_ACCURACY_SQL = SCORED_SQL + """
SELECT run_id, ticker, split, count(*) AS n,
       avg(CASE WHEN (ret > 0) = (prediction > 0) THEN 1.0 ELSE 0.0 END) AS accuracy
FROM sc GROUP BY run_id, ticker, split"""

ZERO_FORECAST_SKILL_SQL = SCORED_SQL + """,
a AS (
  SELECT run_id, ticker, split, count(*) AS n, avg((ret - prediction) * (ret - prediction)) AS mse,
         avg(ret * ret) AS zero_mse
  FROM sc GROUP BY run_id, ticker, split
)
SELECT *, CASE WHEN zero_mse <> 0 THEN 1.0 - mse / zero_mse END AS skill FROM a"""

RUN_LEADERBOARD_SQL = SCORED_SQL + """,
a AS (
  SELECT run_id, count(DISTINCT ticker) AS n_series, count(*) AS n,
         avg((ret - prediction) * (ret - prediction)) AS mse, avg(ret * ret) AS zero_mse
  FROM sc WHERE split = 'test' GROUP BY run_id
)
SELECT *, CAST(rank() OVER (ORDER BY mse) AS INTEGER) AS rank FROM a"""

PROFIT_SUMMARY_SQL = SERIES_SQL + """
SELECT run_id, ticker, count(*) AS n, sum(ret) AS total_actual, sum(follow) AS total_follow,
       sum(contrarian) AS total_contrarian, sum(sized) AS total_sized
FROM prof GROUP BY run_id, ticker"""

ATTACH_PREDICTIONS_KEYED_SQL = SERIES_SQL + """,
lab AS (
  SELECT ticker, dt, CASE WHEN nx > 0 AND c <> 0 THEN (nx - c) / c END AS label
  FROM (
    SELECT ticker, dt, CAST(close AS DOUBLE) AS c,
           lead(CAST(close AS DOUBLE)) OVER (PARTITION BY ticker ORDER BY dt) AS nx
    FROM (
      SELECT * FROM (SELECT DISTINCT ticker, dt, open, high, low, close, volume, adj_close FROM bars) d
      QUALIFY count(*) OVER (PARTITION BY ticker, dt) = 1
    ) cb
  ) b
)
SELECT p.run_id, p.ticker, p.dt, p.ret, lab.label, p.prediction
FROM p LEFT JOIN lab ON lab.ticker = p.ticker AND lab.dt = p.dt"""

LOOKBACKS_SQL = """,
lb AS (SELECT run_id, min(lookback) AS lookback FROM run_specs GROUP BY run_id HAVING count(*) = 1),
pos AS (
  SELECT p.*, lb.lookback,
         lead(prediction, CAST(lb.lookback - 1 AS BIGINT)) OVER (PARTITION BY p.run_id, p.ticker ORDER BY p.dt) AS pos_pred
  FROM p JOIN lb USING (run_id)
)"""

ATTACH_PREDICTIONS_POSITIONAL_SQL = SERIES_SQL + LOOKBACKS_SQL + """
SELECT run_id, ticker, dt, ret, prediction AS keyed_prediction, pos_pred AS positional_prediction FROM pos"""

ALIGNMENT_LEAK_AUDIT_SQL = SERIES_SQL + LOOKBACKS_SQL + """
SELECT run_id, ticker, CAST(min(lookback) AS INTEGER) AS lookback,
       count(*) FILTER (WHERE ret IS NOT NULL AND prediction IS NOT NULL) AS n_keyed,
       avg((ret - prediction) * (ret - prediction)) FILTER (WHERE ret IS NOT NULL AND prediction IS NOT NULL) AS mse_keyed,
       count(*) FILTER (WHERE ret IS NOT NULL AND pos_pred IS NOT NULL) AS n_positional,
       avg((ret - pos_pred) * (ret - pos_pred)) FILTER (WHERE ret IS NOT NULL AND pos_pred IS NOT NULL) AS mse_positional
FROM pos GROUP BY run_id, ticker"""

RUN_EVALUATION_REPORT_SQL = SERIES_SQL + """,
rules AS (SELECT run_id, list_distinct(flatten(list(profit_rules))) AS rules FROM run_specs GROUP BY run_id),
c2 AS (SELECT cum.*, rules.rules FROM cum LEFT JOIN rules USING (run_id))
SELECT run_id, ticker, dt, 'cum_actual' AS variable, cum_actual AS value FROM c2
UNION ALL SELECT run_id, ticker, dt, 'cum_predict', cum_predict FROM c2
UNION ALL SELECT run_id, ticker, dt, 'cum_profit_follow', cum_follow FROM c2 WHERE list_contains(rules, 'follow')
UNION ALL SELECT run_id, ticker, dt, 'cum_profit_contrarian', cum_contrarian FROM c2 WHERE list_contains(rules, 'contrarian')
UNION ALL SELECT run_id, ticker, dt, 'cum_profit_sized', cum_sized FROM c2 WHERE list_contains(rules, 'sized')"""
