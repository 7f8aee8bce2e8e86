"""Sample builders: lookback windows, chronological splits and validation tails.

A sample is one row ``(ticker, dt, idx, x, label, split)`` where ``x`` is a
``[T, F]`` nested float array ending at ``dt``. Windows are built with ``lag``
over the ticker window, so a series is never gathered into one value and the
whole build stays in generated JVM code. The split uses the series length ``n``
counted before windowing, so only the test part loses the first ``T - 1``
rows, and a window that would span a missing value is dropped, never closed up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.series import by_ticker, feature_vectors, labelled_rows, positions

TRAIN_FRACTION = 0.67
VALIDATION_FRACTION = 0.1


def train_cut(n: Column, fraction: float) -> Column:
    """floor(n * fraction) in double arithmetic."""
    return F.floor(n.cast("double") * F.lit(float(fraction))).cast("bigint")


def split_of(idx: Column, n: Column, steps: int, fraction: float = TRAIN_FRACTION) -> Column:
    """'train' when idx - (T - 1) < floor(n * fraction), else 'test'."""
    return F.when(idx - F.lit(steps - 1) < train_cut(n, fraction), "train").otherwise("test")


def with_history(rows: DataFrame, depth: int, value: str = "trail", keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Add ``hist``: the last ``depth`` values of ``value``, oldest first."""
    w = by_ticker(*keys)
    lags = [F.lag(value, k).over(w) if k else F.col(value) for k in range(depth - 1, -1, -1)]
    return rows.withColumn("hist", F.array(*lags))


def window_of(hist: Column, depth: int, steps: int) -> Column:
    """The last ``steps`` entries of a ``depth``-long history, as [T, 1] floats."""
    return F.transform(F.slice(hist, depth - steps + 1, steps), lambda v: F.array(v.cast("float")))


def complete(hist: Column, depth: int, steps: int) -> Column:
    """True when none of the last ``steps`` history entries is NULL."""
    tail = F.slice(hist, depth - steps + 1, steps)
    return F.forall(tail, lambda v: v.isNotNull())


def lookback_windows(bars: DataFrame, steps: int = 5) -> DataFrame:
    """Windows of the last T trailing returns ending at each row, stride one."""
    rows = with_history(labelled_rows(bars), steps)
    ok = (F.col("idx") >= steps - 1) & complete(F.col("hist"), steps, steps)
    return rows.where(ok).select("ticker", "dt", "idx", window_of(F.col("hist"), steps, steps).alias("x"))


def samples_from_rows(rows: DataFrame, steps: int, depth: int | None = None, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Labelled samples for lookback ``steps`` from rows that carry ``hist``.

    ``rows`` must hold ticker, dt, idx, n, fwd and a ``hist`` array at least
    ``steps`` long; building ``hist`` once at the largest lookback lets every
    smaller lookback be cut from it without another shuffle.
    """
    depth = depth or steps
    ok = (F.col("idx") >= steps - 1) & complete(F.col("hist"), depth, steps) & F.col("fwd").isNotNull()
    return rows.where(ok).select(
        "ticker",
        "dt",
        "idx",
        window_of(F.col("hist"), depth, steps).alias("x"),
        F.col("fwd").cast("float").alias("label"),
        split_of(F.col("idx"), F.col("n"), steps, fraction).alias("split"),
    )


def supervised_samples(bars: DataFrame, steps: int = 5, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Each window of trailing returns labelled with its last day's next-day return."""
    rows = with_history(labelled_rows(bars), steps)
    return samples_from_rows(rows, steps, fraction=fraction)


def direction_samples(bars: DataFrame, steps: int = 5, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Lookback samples labelled 1 for an up move and 0 for down or flat."""
    s = supervised_samples(bars, steps, fraction)
    return s.withColumn("label", F.when(F.col("label") > 0, 1).otherwise(0))


def chronological_split(bars: DataFrame, steps: int = 2, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Train/test mark of each complete sample, by time, never shuffled."""
    return supervised_samples(bars, steps, fraction).select("ticker", "dt", "idx", "split")


def with_roles(samples: DataFrame, fraction: float | None = VALIDATION_FRACTION, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Add ``role``: 'fit' or 'validation' inside the training split, else 'test'.

    Of ``m`` training samples the first floor(m * (1 - fraction)) in date order
    are fitted and the rest validate. The window is partitioned by the series
    keys and the split, which the series exchange already satisfies.
    """
    if fraction is None:
        return samples.withColumn("role", F.when(F.col("split") == "train", "fit").otherwise("test"))
    w = Window.partitionBy(*keys, "split")
    k = F.row_number().over(w.orderBy("dt")) - 1
    m = F.count(F.lit(1)).over(w)
    cut = F.floor(m.cast("double") * F.lit(1.0 - float(fraction)))
    role = F.when(F.col("split") != "train", "test").when(k < cut, "fit").otherwise("validation")
    return samples.withColumn("role", role)


def validation_tail(bars: DataFrame, steps: int = 2, fraction: float = VALIDATION_FRACTION) -> DataFrame:
    """Role of each complete sample: fit, validation (last 10% of train) or test."""
    return with_roles(supervised_samples(bars, steps), fraction).select("ticker", "dt", "role")


def single_step_samples(bars: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """One-step samples x = [[trail]] with the next-day return as label."""
    return supervised_samples(bars, 1, fraction)


def split_sizes(bars: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Per ticker: rows in the modelling range, train size and test size."""
    rows = labelled_rows(bars)
    per = rows.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"))
    return per.select(
        "ticker",
        "n",
        train_cut(F.col("n"), fraction).alias("train_size"),
        (F.col("n") - train_cut(F.col("n"), fraction)).alias("test_size"),
    )


def lookback_sample_sizes(
    bars: DataFrame,
    lookbacks: Sequence[int] = (1, 2, 5),
    fraction: float = TRAIN_FRACTION,
    validation: float = VALIDATION_FRACTION,
) -> DataFrame:
    """Counts of samples, train, fitted, validation and test per ticker and T.

    The history is built once at the largest lookback; every row is then
    expanded by the lookbacks and counted in one aggregation.
    """
    depth = max(lookbacks)
    rows = with_history(labelled_rows(bars), depth)
    per_t = rows.select("*", F.explode(F.array(*[F.lit(int(t)) for t in lookbacks])).alias("t"))
    t = F.col("t")
    ok = (F.col("idx") >= t - 1) & F.col("fwd").isNotNull() & F.forall(
        F.slice(F.col("hist"), F.lit(depth + 1) - t, t), lambda v: v.isNotNull()
    )
    is_train = ok & (F.col("idx") - (t - 1) < train_cut(F.col("n"), fraction))
    agg = per_t.groupBy("ticker", "t").agg(
        F.first("n").alias("n"),
        F.count(F.when(ok, 1)).alias("samples"),
        F.count(F.when(is_train, 1)).alias("train"),
    )
    fitted = F.floor(F.col("train").cast("double") * F.lit(1.0 - validation)).cast("bigint")
    return agg.select(
        "ticker",
        F.col("t").cast("int").alias("t"),
        F.col("n").cast("bigint").alias("n"),
        "samples",
        "train",
        fitted.alias("fitted"),
        (F.col("train") - fitted).alias("validation"),
        (F.col("samples") - F.col("train")).alias("test"),
    )


def vector_samples(target_rows: DataFrame, member_returns: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """One-step samples whose features are all members' returns that day.

    ``target_rows`` holds (ticker, dt, fwd) of the forecast series;
    ``member_returns`` holds (dt, ticker, ret). Members are in code-point order,
    NULL where a member has no value. The split counts the target series' rows,
    window per series.
    """
    layout = positions(member_returns)
    width = F.coalesce(layout.agg(F.max("width")).scalar(), F.lit(0))
    joined = target_rows.join(feature_vectors(member_returns, layout), "dt", "left").withColumn("width", width)
    feats = F.coalesce("features", F.array_repeat(F.lit(None).cast("float"), F.col("width")))
    pos = F.row_number().over(by_ticker()) - 1
    n = F.count(F.lit(1)).over(Window.partitionBy("ticker"))
    return joined.select(
        "ticker",
        "dt",
        F.array(feats).alias("x"),
        F.col("fwd").cast("float").alias("label"),
        F.when(pos < train_cut(n, fraction), "train").otherwise("test").alias("split"),
    )
