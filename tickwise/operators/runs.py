"""Checks and cost figures for registered runs and their stored forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.returns import nan_to_null

#: Columns of a run spec that define the model, as opposed to bookkeeping.
SPEC_COLUMNS = [
    "lookback", "lstm_units", "dense_units", "dense_activations", "dropout", "dense_init",
    "validation_fraction", "metrics", "batch_size", "epochs", "seed", "train_fraction",
    "profit_rules", "feature_set",
]


def run_spec_conflicts(run_specs: DataFrame) -> DataFrame:
    """Run names registered more than once, with how many distinct specs they carry."""
    agg = run_specs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_registrations"),
        F.count_distinct(F.struct(*SPEC_COLUMNS)).alias("n_distinct_specs"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    )
    return agg.where(F.col("n_registrations") >= 2)


def duplicate_run_writes(predictions: DataFrame) -> DataFrame:
    """Series (run_id, ticker) in which some date was written more than once.

    Rows of one date are compared through the least and greatest row value
    (NaN equals NaN in Spark's ordering), so the check is one aggregation per
    date followed by one per series, both with map-side combining.
    """
    row = F.struct("idx", "split", "ret", "prediction")
    per_date = predictions.groupBy("run_id", "ticker", "dt").agg(
        F.count(F.lit(1)).alias("rows"), F.min(row).alias("lo"), F.max(row).alias("hi")
    )
    per_series = per_date.groupBy("run_id", "ticker").agg(
        F.sum("rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_dates"),
        F.count(F.when(F.col("rows") > 1, 1)).alias("n_repeated_dates"),
        F.count(F.when(~F.col("lo").eqNullSafe(F.col("hi")), 1)).alias("n_conflicting_dates"),
    )
    return per_series.where(F.col("n_repeated_dates") > 0).select(
        "run_id", "ticker", F.col("n_rows").cast("bigint"), "n_dates", "n_repeated_dates", "n_conflicting_dates"
    )


def rejected_runs(predictions: DataFrame) -> DataFrame:
    """run_id values with any (run_id, ticker, dt) in more than one row."""
    keys = predictions.groupBy("run_id", "ticker", "dt").agg(F.count(F.lit(1)).alias("_n"))
    return keys.where(F.col("_n") > 1).select("run_id").distinct()


def constant_forecast_runs(predictions: DataFrame) -> DataFrame:
    """Series whose forecasts never vary, or fail on more than a tenth of rows."""
    p = nan_to_null("prediction")
    agg = predictions.groupBy("run_id", "ticker").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(p.isNull(), 1)).alias("n_missing"),
        F.count_distinct(p).alias("n_distinct"),
        F.min(p).alias("min_pred"),
        F.max(p).alias("max_pred"),
    )
    return agg.where((F.col("n_distinct") <= 1) | (F.col("n_missing") > F.col("n") / F.lit(10.0)))


def _chain_params(units: Column, width: Column, per_layer) -> Column:
    """Fold a unit list from an input width: returns struct(width, params)."""
    start = F.struct(width.cast("bigint").alias("w"), F.lit(0).cast("bigint").alias("p"))
    return F.aggregate(
        units,
        start,
        lambda acc, h: F.struct(h.cast("bigint").alias("w"), (acc["p"] + per_layer(acc["w"], h.cast("bigint"))).alias("p")),
    )


def spec_parameter_counts(run_specs: DataFrame, member_count: int) -> DataFrame:
    """Trainable parameters of each registered configuration.

    An LSTM layer of H units on width w has 4H(w + H + 1) parameters and a
    dense layer of u units has w*u + u. ``member_count`` is the input width of
    member-feature runs; fund-feature runs have one input.
    """
    f = F.when(F.col("feature_set") == "members", F.lit(int(member_count))).otherwise(F.lit(1))
    lstm = _chain_params(F.col("lstm_units"), f, lambda w, h: F.lit(4) * h * (w + h + F.lit(1)))
    specs = run_specs.withColumn("_lstm", lstm)
    dense = _chain_params(F.col("dense_units"), F.col("_lstm.w"), lambda w, u: w * u + u)
    return specs.select(
        "run_id", "created_at",
        F.col("_lstm.p").alias("lstm_params"),
        dense["p"].alias("dense_params"),
        (F.col("_lstm.p") + dense["p"]).alias("total"),
    )


def optimizer_step_counts(run_specs: DataFrame, train_counts: DataFrame) -> DataFrame:
    """Mini-batch updates each fund-feature configuration needs.

    ``train_counts`` holds (lookback, train_fraction, train): the fund series'
    training-sample count for each lookback and fraction in use.
    """
    specs = run_specs.where(F.col("feature_set") == "fund")
    j = specs.join(train_counts, ["lookback", "train_fraction"], "left")
    train = F.coalesce(F.col("train"), F.lit(0)).cast("bigint")
    vf = F.col("validation_fraction")
    fitted = F.when(vf.isNull(), train).otherwise(F.floor(train.cast("double") * (F.lit(1.0) - vf))).cast("bigint")
    steps = F.col("epochs").cast("bigint") * F.ceil(fitted.cast("double") / F.col("batch_size").cast("double")).cast("bigint")
    return j.select("run_id", "created_at", train.alias("train"), fitted.alias("fitted"), steps.alias("steps"))
