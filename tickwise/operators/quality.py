"""Data-quality reports over the stored bar table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.returns import trimmed
from tickwise.schemas import BAR_VALUES


def bar_quality_report(bars: DataFrame) -> DataFrame:
    """Per ticker counts of duplicates, conflicting keys, missing and bad prices.

    Exact duplicates are counted from a distinct-row aggregate, conflicting keys
    from a per-date aggregate over it; both combine map-side before shuffling.
    """
    cols = ["ticker", "dt", *BAR_VALUES]
    per_ticker = bars.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("close").isNull(), 1)).alias("n_null_close"),
        F.count(F.when(F.col("close") == 0, 1)).alias("n_zero_close"),
        F.count(F.when(F.col("close") < 0, 1)).alias("n_negative_close"),
        F.count(F.when(F.col("adj_close").isNull(), 1)).alias("n_null_adj"),
        F.count(F.when(F.col("volume") == 0, 1)).alias("n_zero_volume"),
    )
    per_key = bars.select(*cols).distinct().groupBy("ticker", "dt").agg(F.count(F.lit(1)).alias("variants"))
    per_ticker_keys = per_key.groupBy("ticker").agg(
        F.sum("variants").alias("n_distinct"),
        F.count(F.when(F.col("variants") > 1, 1)).alias("n_conflict_keys"),
    )
    j = per_ticker.join(per_ticker_keys, "ticker", "left")
    return j.select(
        "ticker", "n_rows",
        (F.col("n_rows") - F.col("n_distinct")).cast("bigint").alias("n_exact_dups"),
        "n_conflict_keys", "n_null_close", "n_zero_close", "n_negative_close", "n_null_adj", "n_zero_volume",
    )


def bar_range_violations(bars: DataFrame) -> DataFrame:
    """Distinct bars whose prices contradict each other, with one flag per rule.

    Each rule is checked only where its inputs are present; a NULL flag counts
    as not broken.
    """
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    flags = {
        "hl": F.coalesce(h < lo, F.lit(False)),
        "open_out": F.coalesce(o < lo, F.lit(False)) | F.coalesce(o > h, F.lit(False)),
        "close_out": F.coalesce(c < lo, F.lit(False)) | F.coalesce(c > h, F.lit(False)),
        "nonpositive": F.coalesce(c <= 0, F.lit(False)),
    }
    d = bars.select("ticker", "dt", *BAR_VALUES).distinct()
    out = d.select("*", *[v.alias(k) for k, v in flags.items()])
    return out.where(F.col("hl") | F.col("open_out") | F.col("close_out") | F.col("nonpositive"))


def trading_gaps(bars: DataFrame, min_days: int = 7) -> DataFrame:
    """Consecutive distinct dates of a ticker at least ``min_days`` apart."""
    d = bars.select("ticker", "dt").distinct()
    nxt = F.lead("dt").over(Window.partitionBy("ticker").orderBy("dt"))
    g = d.select("ticker", F.col("dt").alias("gap_start"), nxt.alias("gap_end"))
    g = g.withColumn("gap_days", F.datediff("gap_end", "gap_start").cast("int"))
    return g.where(F.col("gap_days") >= min_days)


def symbol_coverage(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Each ticker of the symbol list or the bar table, and whether it is in both.

    status is ``both``, ``listed_only`` (listed but never trades) or
    ``unlisted`` (trades but is missing from the list); ``padded`` marks a
    listing whose ticker carries surrounding white space. One aggregation per
    side and a full outer join on the ticker.
    """
    listed = symbols.groupBy(trimmed("ticker").alias("ticker")).agg(
        F.min("kind").alias("kind"), F.max(F.col("ticker") != trimmed("ticker")).alias("padded")
    )
    traded = bars.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_bars"), F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt")
    )
    j = listed.join(traded, "ticker", "full_outer")
    status = (
        F.when(F.col("kind").isNotNull() & F.col("n_bars").isNotNull(), "both")
        .when(F.col("kind").isNotNull(), "listed_only")
        .otherwise("unlisted")
    )
    return j.select(
        "ticker", "kind", F.coalesce(F.col("n_bars"), F.lit(0)).cast("bigint").alias("n_bars"),
        "first_dt", "last_dt", status.alias("status"), F.coalesce(F.col("padded"), F.lit(False)).alias("padded"),
    )


def reconcile_bars(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Per ticker, how the stored bars differ from the newest downloads.

    Identical stored rows count once. Dates that still have several different
    rows are conflicts and are compared with nothing. ``n_new`` counts landed days
    after the ticker's last stored one. NULL differs from any number.
    """
    values = F.struct(*BAR_VALUES)
    kept = stored.groupBy("ticker", "dt").agg(F.min(values).alias("s"), (~F.min(values).eqNullSafe(F.max(values))).alias("conflict"))
    both = kept.join(landed.select("ticker", "dt", values.alias("l")), ["ticker", "dt"], "full_outer")
    both = both.withColumn("last_stored", F.max(F.when(F.col("s").isNotNull(), F.col("dt"))).over(Window.partitionBy("ticker")))
    compared = ~F.coalesce("conflict", F.lit(False))
    in_both = compared & F.col("s").isNotNull() & F.col("l").isNotNull()
    only_landed = F.col("s").isNull()

    def differs(*names: str) -> Column:
        return in_both & ~reduce(Column.__and__, [F.col(f"s.{n}").eqNullSafe(F.col(f"l.{n}")) for n in names])

    price = differs("open", "high", "low", "close")
    return both.groupBy("ticker").agg(
        F.count_if("conflict").alias("n_conflicts"),
        F.count_if(in_both).alias("n_both"),
        F.count_if(compared & F.col("l").isNull()).alias("n_only_stored"),
        F.count_if(only_landed).alias("n_only_landed"),
        F.count_if(only_landed & (F.col("last_stored").isNull() | (F.col("dt") > F.col("last_stored")))).alias("n_new"),
        F.count_if(price).alias("n_price_diff"),
        F.count_if(differs("volume")).alias("n_volume_diff"),
        F.count_if(differs("adj_close")).alias("n_adj_diff"),
        F.min(F.when(price, F.col("dt"))).alias("first_diff"),
        F.max(F.when(price, F.col("dt"))).alias("last_diff"),
    )
