"""Evaluation of stored forecasts: curves, trading rules, errors and alignment.

A forecast series is (run_id, ticker) in date order. Every window below is
partitioned by those two keys with the same ordering, so Spark plans a single
exchange and a single sort for all curves and rules of a report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.returns import nan_to_null, signal

SERIES = ("run_id", "ticker")
RULES = ("follow", "contrarian", "sized")
SIZED_SCALE = 100.0


def series_window(keys: Sequence[str] = SERIES) -> Window:
    return Window.partitionBy(*keys).orderBy("dt")


def running(c: Column, keys: Sequence[str] = SERIES) -> Column:
    """Running sum up to and including the row; NULLs skipped."""
    return F.sum(c).over(series_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow))


def unique_series(predictions: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Drop every series that repeats a date, and read NaN forecasts as NULL.

    A repeated date shows up as an equal neighbour in date order; the flag is
    spread over the series with an unordered window on the same partitioning.
    """
    w = series_window(keys)
    rep = F.coalesce(F.lag("dt").over(w) == F.col("dt"), F.lit(False)) | F.coalesce(
        F.lead("dt").over(w) == F.col("dt"), F.lit(False)
    )
    flagged = predictions.withColumn("_rep", rep)
    bad = F.max("_rep").over(Window.partitionBy(*keys))
    return (
        flagged.withColumn("_bad", bad)
        .where(~F.col("_bad"))
        .drop("_rep", "_bad")
        .withColumn("prediction", nan_to_null("prediction"))
    )


def side(signal_lag: int = 1, keys: Sequence[str] = SERIES) -> Column:
    """Sign of the forecast ``signal_lag`` rows back (0 when absent or zero)."""
    p = F.lag("prediction", signal_lag).over(series_window(keys)) if signal_lag else F.col("prediction")
    return signal(p)


def rule_profit(
    rule: str,
    signal_lag: int = 1,
    scale: float = SIZED_SCALE,
    size_lag: int = 0,
    keys: Sequence[str] = SERIES,
) -> Column:
    """Daily profit of a trading rule; 0 without a signal, NULL on a NULL factor.

    follow: s * ret; contrarian: -s * ret; sized: -s * ret * scale * |forecast|
    where the forecast for the size is ``size_lag`` rows back.
    """
    s = side(signal_lag, keys)
    ret = F.col("ret")
    if rule == "follow":
        val = s * ret
    elif rule == "contrarian":
        val = -s * ret
    elif rule == "sized":
        size = F.lag("prediction", size_lag).over(series_window(keys)) if size_lag else F.col("prediction")
        val = -s * ret * F.lit(float(scale)) * F.abs(size)
    else:
        raise ValueError(f"unknown trading rule {rule!r}; expected one of {RULES}")
    return F.when(s != 0, val).otherwise(F.lit(0.0))


def cumulative_curves(predictions: DataFrame) -> DataFrame:
    """Running additive sums of actual and predicted returns per series."""
    p = unique_series(predictions)
    return p.select(
        "run_id", "ticker", "dt",
        running(F.col("ret")).alias("cum_actual"),
        running(F.col("prediction")).alias("cum_predict"),
    )


def daily_profit(predictions: DataFrame, rule: str, signal_lag: int = 1, scale: float = SIZED_SCALE, size_lag: int = 0) -> DataFrame:
    """Daily profit of one rule per series row: (run_id, ticker, dt, profit)."""
    p = unique_series(predictions)
    return p.select("run_id", "ticker", "dt", rule_profit(rule, signal_lag, scale, size_lag).alias("profit"))


def follow_profit(predictions: DataFrame, signal_lag: int = 1) -> DataFrame:
    """Long after a positive forecast, short after a negative one."""
    return daily_profit(predictions, "follow", signal_lag)


def contrarian_profit(predictions: DataFrame, signal_lag: int = 1) -> DataFrame:
    """Short after a positive forecast, long after a negative one."""
    return daily_profit(predictions, "contrarian", signal_lag)


def sized_profit(predictions: DataFrame, scale: float = SIZED_SCALE, signal_lag: int = 1, size_lag: int = 0) -> DataFrame:
    """Contrarian bet sized by the forecast's magnitude."""
    return daily_profit(predictions, "sized", signal_lag, scale, size_lag)


def profit_curves(predictions: DataFrame, rule: str = "contrarian", signal_lag: int = 1) -> DataFrame:
    """Cumulative profit of one rule beside the cumulative actual and forecast."""
    p = unique_series(predictions).withColumn("profit", rule_profit(rule, signal_lag))
    return p.select(
        "run_id", "ticker", "dt",
        running(F.col("ret")).alias("cum_actual"),
        running(F.col("prediction")).alias("cum_predict"),
        running(F.col("profit")).alias("cum_profit"),
    )


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Wide to long (ids..., variable, value), NULL values kept as rows."""
    return df.unpivot(list(ids), list(values), "variable", "value")


def melt_curves(predictions: DataFrame) -> DataFrame:
    """Each stored prediction row as two rows: ret and prediction."""
    p = predictions.select("run_id", "ticker", "dt", "ret", nan_to_null("prediction").alias("prediction"))
    return melt(p, ["run_id", "ticker", "dt"], ["ret", "prediction"])


def curve_table(predictions: DataFrame, rule: str | None = None) -> DataFrame:
    """Long-form chart table of the curves (and one rule's profit), date order."""
    if rule is None:
        wide, values = cumulative_curves(predictions), ["cum_actual", "cum_predict"]
    else:
        wide, values = profit_curves(predictions, rule), ["cum_actual", "cum_predict", "cum_profit"]
    return melt(wide, ["run_id", "ticker", "dt"], values).orderBy("run_id", "ticker", "dt", "variable")


def scatter_table(predictions: DataFrame) -> DataFrame:
    """Actual against forecast pairs of every stored row, in row-index order."""
    return predictions.select(
        "run_id", "ticker", "idx", "ret", nan_to_null("prediction").alias("prediction")
    ).orderBy("run_id", "ticker", "idx")


def _scored(p: DataFrame) -> DataFrame:
    return p.where(F.col("ret").isNotNull() & F.col("prediction").isNotNull())


def _sq(a: Column, b: Column | None = None) -> Column:
    d = a - b if b is not None else a
    return d * d


def forecast_mse(predictions: DataFrame, by: Sequence[str] = ("run_id", "ticker", "split")) -> DataFrame:
    """Mean squared forecast error per run, series and split."""
    p = _scored(unique_series(predictions))
    return p.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(_sq(F.col("ret"), F.col("prediction"))).alias("mse")
    )


def forecast_accuracy(predictions: DataFrame, by: Sequence[str] = ("run_id", "ticker", "split")) -> DataFrame:
    """Share of rows whose label equals the forecast rounded half to even."""
    p = _scored(unique_series(predictions))
    hit = (F.col("ret") == F.rint("prediction")).cast("double")
    return p.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))


def direction_accuracy(predictions: DataFrame, by: Sequence[str] = ("run_id", "ticker", "split")) -> DataFrame:
    """Share of days on which the forecast called the direction right."""
    p = _scored(unique_series(predictions))
    hit = ((F.col("ret") > 0) == (F.col("prediction") > 0)).cast("double")
    return p.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))


def zero_forecast_skill(predictions: DataFrame) -> DataFrame:
    """Error against always forecasting zero, per run, series and split."""
    p = _scored(unique_series(predictions))
    agg = p.groupBy("run_id", "ticker", "split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(_sq(F.col("ret"), F.col("prediction"))).alias("mse"),
        F.avg(_sq(F.col("ret"))).alias("zero_mse"),
    )
    skill = F.when(F.col("zero_mse") != 0, F.lit(1.0) - F.col("mse") / F.col("zero_mse"))
    return agg.withColumn("skill", skill)


def run_leaderboard(predictions: DataFrame) -> DataFrame:
    """Runs ranked by pooled test-set error across all their series.

    The rank is taken over the per-run summary (one row per run), after the
    distributed aggregation has reduced the data.
    """
    p = _scored(unique_series(predictions)).where(F.col("split") == "test")
    agg = p.groupBy("run_id").agg(
        F.count_distinct("ticker").alias("n_series"),
        F.count(F.lit(1)).alias("n"),
        F.avg(_sq(F.col("ret"), F.col("prediction"))).alias("mse"),
        F.avg(_sq(F.col("ret"))).alias("zero_mse"),
    )
    return agg.withColumn("rank", F.rank().over(Window.orderBy("mse")).cast("int"))


def profit_summary(predictions: DataFrame, signal_lag: int = 1) -> DataFrame:
    """Totals of the three trading rules per series, beside the buy-and-hold sum."""
    p = unique_series(predictions).select(
        "run_id", "ticker", "ret",
        *[rule_profit(r, signal_lag).alias(r) for r in RULES],
    )
    return p.groupBy("run_id", "ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("ret").alias("total_actual"),
        F.sum("follow").alias("total_follow"),
        F.sum("contrarian").alias("total_contrarian"),
        F.sum("sized").alias("total_sized"),
    )


def attach_predictions_keyed(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Each forecast beside the label of the bar with the same ticker and date.

    ``labels`` is (ticker, dt, label). Keying by the window's end date is the
    safe alignment: a forecast never sits next to a return its input contained.
    """
    p = unique_series(predictions)
    return p.join(labels.select("ticker", "dt", "label"), ["ticker", "dt"], "left").select(
        "run_id", "ticker", "dt", "ret", "label", "prediction"
    )


def single_lookbacks(run_specs: DataFrame) -> DataFrame:
    """(run_id, lookback) of runs registered exactly once."""
    return (
        run_specs.groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.first("lookback").alias("lookback"))
        .where(F.col("_n") == 1)
        .select("run_id", F.col("lookback").cast("int").alias("lookback"))
    )


def positional_forecast(lookbacks: Sequence[int], keys: Sequence[str] = SERIES) -> Column:
    """Forecast of the row T - 1 places later, for a per-row lookback column T.

    Spark's lead takes a literal offset, so one lead per distinct lookback is
    computed in the same window pass and the row's own T picks among them.
    """
    w = series_window(keys)
    out = F.lit(None).cast("double")
    for t in sorted(set(int(t) for t in lookbacks), reverse=True):
        val = F.col("prediction") if t == 1 else F.lead("prediction", t - 1).over(w)
        out = F.when(F.col("lookback") == t, val).otherwise(out)
    return out


def attach_predictions_positional(predictions: DataFrame, lookbacks: DataFrame, distinct_lookbacks: Sequence[int]) -> DataFrame:
    """Reproduce the original misalignment: forecasts T - 1 rows too early."""
    p = unique_series(predictions).join(lookbacks, "run_id", "inner")
    return p.select(
        "run_id", "ticker", "dt", "ret",
        F.col("prediction").alias("keyed_prediction"),
        positional_forecast(distinct_lookbacks).alias("positional_prediction"),
    )


def alignment_leak_audit(predictions: DataFrame, lookbacks: DataFrame, distinct_lookbacks: Sequence[int]) -> DataFrame:
    """Error under the keyed and the positional alignment, per series."""
    p = attach_predictions_positional(predictions, lookbacks, distinct_lookbacks).join(lookbacks, "run_id")
    ret = F.col("ret")
    key_ok = ret.isNotNull() & F.col("keyed_prediction").isNotNull()
    pos_ok = ret.isNotNull() & F.col("positional_prediction").isNotNull()
    return p.groupBy("run_id", "ticker").agg(
        F.first("lookback").alias("lookback"),
        F.count(F.when(key_ok, 1)).alias("n_keyed"),
        F.avg(F.when(key_ok, _sq(ret, F.col("keyed_prediction")))).alias("mse_keyed"),
        F.count(F.when(pos_ok, 1)).alias("n_positional"),
        F.avg(F.when(pos_ok, _sq(ret, F.col("positional_prediction")))).alias("mse_positional"),
    )


def run_evaluation_report(predictions: DataFrame, rules: DataFrame) -> DataFrame:
    """Long chart table: cumulative curves plus each listed rule's cumulative profit.

    ``rules`` is (run_id, rules array<string>). All curves of a series come from
    one window pass; the long form keeps only the rules the run lists.
    """
    p = unique_series(predictions).join(rules, "run_id", "left")
    cols = [
        running(F.col("ret")).alias("cum_actual"),
        running(F.col("prediction")).alias("cum_predict"),
    ] + [running(rule_profit(r)).alias(f"cum_profit_{r}") for r in RULES]
    wide = p.select("run_id", "ticker", "dt", "rules", *cols)
    values = ["cum_actual", "cum_predict"] + [f"cum_profit_{r}" for r in RULES]
    long = wide.unpivot(["run_id", "ticker", "dt", "rules"], values, "variable", "value")
    listed = F.col("variable").isin("cum_actual", "cum_predict") | F.coalesce(
        F.array_contains(F.col("rules"), F.regexp_replace("variable", "^cum_profit_", "")), F.lit(False)
    )
    return long.where(listed).select("run_id", "ticker", "dt", "variable", "value")
