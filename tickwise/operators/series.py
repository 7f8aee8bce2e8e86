"""Series operators: cleaning bars, returns, positions, ranges and universes.

A panel is a long DataFrame keyed by (ticker, dt). "Next" and "previous" mean
the neighbouring row of the same ticker in date order, whatever the calendar
gap. Every window here is partitioned by ticker, so one hash exchange on
ticker feeds all of them and one ticker's history (a few thousand rows) is the
largest unit any task holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.returns import forward_return, trailing_return, trimmed
from tickwise.schemas import BAR_VALUES

#: Date range the forecasting runs model, both bounds exclusive.
MODEL_AFTER = "1998-12-22"
MODEL_BEFORE = "2017-02-28"


def by_ticker(*keys: str) -> Window:
    return Window.partitionBy(*(keys or ("ticker",))).orderBy("dt")


def clean_bars(bars: DataFrame) -> DataFrame:
    """Count identical rows once and drop (ticker, dt) keys whose rows disagree.

    Bars are dealt out by ticker once. That serves the removal of identical rows,
    the search for conflicting keys (equal neighbouring dates inside the ticker
    window) and the return windows that follow.
    """
    cols = ["ticker", "dt", *BAR_VALUES]
    distinct = bars.select(*cols).repartition("ticker").distinct()
    w = by_ticker()
    flagged = distinct.withColumn(
        "_conflict",
        F.coalesce(F.lag("dt").over(w) == F.col("dt"), F.lit(False))
        | F.coalesce(F.lead("dt").over(w) == F.col("dt"), F.lit(False)),
    )
    return flagged.where(~F.col("_conflict")).drop("_conflict")


def with_returns(
    bars: DataFrame,
    price: str = "close",
    trailing: str | None = "trail",
    forward: str | None = "fwd",
    keys: Sequence[str] = ("ticker",),
) -> DataFrame:
    """Add guarded trailing and/or forward returns of ``price`` per series."""
    w = by_ticker(*keys)
    out = bars
    if trailing:
        out = out.withColumn(trailing, trailing_return(F.col(price), F.lag(price).over(w)))
    if forward:
        out = out.withColumn(forward, forward_return(F.col(price), F.lead(price).over(w)))
    return out


def trailing_returns(bars: DataFrame, price: str = "close") -> DataFrame:
    """Return of each bar against the ticker's previous bar: (dt, ticker, ret)."""
    r = with_returns(clean_bars(bars), price=price, trailing="ret", forward=None)
    return r.select("dt", "ticker", "ret")


def forward_returns(bars: DataFrame, price: str = "close") -> DataFrame:
    """Move from each bar's close to the ticker's next close: (dt, ticker, ret)."""
    r = with_returns(clean_bars(bars), price=price, trailing=None, forward="ret")
    return r.select("dt", "ticker", "ret")


def adjusted_trailing_returns(bars: DataFrame) -> DataFrame:
    """Trailing returns on the adjusted close."""
    return trailing_returns(bars, price="adj_close")


def row_index(df: DataFrame, keys: Sequence[str] = ("ticker",), name: str = "idx") -> DataFrame:
    """Zero-based position of each row in its series' date order."""
    return df.withColumn(name, F.row_number().over(by_ticker(*keys)) - 1)


def bar_positions(bars: DataFrame) -> DataFrame:
    """Position of each cleaned bar in its ticker's history: (ticker, dt, idx)."""
    return row_index(clean_bars(bars)).select("ticker", "dt", F.col("idx").cast("bigint"))


def date_range(after: str = MODEL_AFTER, before: str = MODEL_BEFORE) -> Column:
    """after < dt < before, both bounds exclusive."""
    return (F.col("dt") > F.lit(after).cast("date")) & (F.col("dt") < F.lit(before).cast("date"))


def select_range(returns: DataFrame, after: str = MODEL_AFTER, before: str = MODEL_BEFORE) -> DataFrame:
    """Rows of a return table strictly inside (after, before).

    Returns must be computed before this filter so the first row in range keeps
    its return; Catalyst does not push a dt filter below the window.
    """
    return returns.where(date_range(after, before)).select("dt", "ticker", "ret")


def universe(symbols: DataFrame, kind: str | None = None) -> DataFrame:
    """Distinct trimmed tickers of the symbol list, optionally of one kind."""
    s = symbols
    if kind is not None:
        s = s.where(F.col("kind") == kind)
    return s.select(trimmed("ticker").alias("ticker")).distinct()


def restrict_universe(bars: DataFrame, symbols: DataFrame, kind: str | None = None) -> DataFrame:
    """Bars of tickers in the symbol list (trimmed, case kept); rows unchanged.

    A left-semi join never multiplies bar rows; the optimizer broadcasts the
    symbol side when its measured size allows and shuffles otherwise.
    """
    return bars.join(universe(symbols, kind), "ticker", "left_semi")


def first_dates(bars: DataFrame) -> DataFrame:
    """Earliest and latest date, row and day counts and NULL closes per ticker."""
    return bars.groupBy("ticker").agg(
        F.min("dt").alias("min_dt"),
        F.max("dt").alias("max_dt"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("dt").alias("n_days"),
        F.count(F.when(F.col("close").isNull(), 1)).alias("n_null_close"),
    )


def history_filter(
    bars: DataFrame, symbols: DataFrame, cutoff: str = "2003-01-01", kind: str = "member"
) -> DataFrame:
    """Trailing returns after ``cutoff`` of members whose history starts by it.

    The first date comes from an unordered window over the same ticker
    partition as the returns, so the whole job is one dedup and one window
    pass. Only the first date is checked; later holes are not (see
    trading_gaps).
    """
    clean = restrict_universe(clean_bars(bars), symbols, kind)
    r = with_returns(clean, trailing="ret", forward=None)
    r = r.withColumn("_start", F.min("dt").over(Window.partitionBy("ticker")))
    cut = F.lit(cutoff).cast("date")
    return r.where((F.col("_start") <= cut) & (F.col("dt") > cut)).select("dt", "ticker", "ret")


def direction_label(bars: DataFrame) -> DataFrame:
    """1 when the next-day return is positive, 0 when not, NULL when unknown."""
    r = with_returns(clean_bars(bars), trailing=None, forward="fwd")
    return r.select("ticker", "dt", F.when(F.col("fwd") > 0, 1).when(F.col("fwd") <= 0, 0).alias("label"))


def labelled_rows(
    bars: DataFrame, after: str | None = MODEL_AFTER, before: str | None = MODEL_BEFORE
) -> DataFrame:
    """Cleaned bars with trail, fwd, idx and n inside the date range.

    Returns are computed on the full history first, then the range is applied,
    then each row gets its zero-based position idx and the series length n
    among the kept rows. This is the common input of every sample builder.
    """
    r = with_returns(clean_bars(bars))
    if after is not None or before is not None:
        cond = F.lit(True)
        if after is not None:
            cond = cond & (F.col("dt") > F.lit(after).cast("date"))
        if before is not None:
            cond = cond & (F.col("dt") < F.lit(before).cast("date"))
        r = r.where(cond)
    w = by_ticker()
    return r.select(
        "ticker",
        "dt",
        "close",
        "trail",
        "fwd",
        (F.row_number().over(w) - 1).cast("bigint").alias("idx"),
        F.count(F.lit(1)).over(Window.partitionBy("ticker")).alias("n"),
    )


def align_labels(bars: DataFrame) -> DataFrame:
    """Each row's trailing return as feature beside its next-day return as label."""
    rows = labelled_rows(bars)
    return rows.select("ticker", "dt", F.col("trail").alias("feature"), F.col("fwd").alias("label"))


def positions(tickers: DataFrame) -> DataFrame:
    """The layout of wide outputs: (ticker, pos, width), in code-point order.

    Each wide row holds one value per ticker, so one row with all names is no
    larger than a row of the output.
    """
    names = tickers.agg(F.array_sort(F.collect_set("ticker")).alias("names"))
    return names.select(F.size("names").alias("width"), F.posexplode("names").alias("pos", "ticker"))


def pivot_long(returns: DataFrame, tickers: DataFrame) -> DataFrame:
    """Long form of the wide date-by-ticker matrix: every (dt, listed ticker) cell.

    Dates are those on which any listed ticker has a row. Each date row is
    expanded by the listed names, then the values are attached with an
    equi-join; cells without a row are NULL. The output is the matrix itself,
    so it grows only with it.
    """
    listed = tickers.select("ticker").distinct()
    r = returns.join(listed, "ticker", "left_semi").select("dt", "ticker", "ret")
    names = listed.agg(F.array_sort(F.collect_set("ticker"))).scalar()
    grid = r.select("dt").distinct().withColumn("names", names).select("dt", F.explode("names").alias("ticker"))
    return grid.join(r, ["dt", "ticker"], "left").select("dt", "ticker", "ret")


def pivot_wide(returns: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """One row per date and one column per listed ticker (for a short list)."""
    return returns.groupBy("dt").pivot("ticker", list(tickers)).agg(F.first("ret"))


def feature_vectors(returns: DataFrame, layout: DataFrame, value: str = "ret") -> DataFrame:
    """Pack each date's values into one float array, laid out by ``positions``.

    ``returns`` has one row per date and ticker; a ticker without a row that day
    gives NULL. Values are sorted by position and the gaps between neighbours
    filled, so the plan is the same for any number of tickers.
    """
    cell = F.struct("pos", F.col(value).cast("float").alias("v"))
    days = returns.join(layout, "ticker").groupBy("dt").agg(
        F.sort_array(F.collect_list(cell)).alias("cells"), F.max("width").alias("width")
    )

    def nulls(n: Column) -> Column:
        return F.array_repeat(F.lit(None).cast("float"), n.cast("int"))

    def with_gap(c: Column, i: Column) -> Column:
        before = F.coalesce(F.get("cells", i - 1)["pos"], F.lit(-1))
        return F.concat(nulls(c["pos"] - before - 1), F.array(c["v"]))

    rest = nulls(F.col("width") - 1 - F.element_at("cells", -1)["pos"])
    return days.select("dt", F.concat(F.flatten(F.transform("cells", with_gap)), rest).alias("features"))


def lead_correlations(bars: DataFrame, members: DataFrame, fund: str) -> DataFrame:
    """How each member's daily return goes with the fund's return of the same and of the next day.

    ``members(ticker)`` each get a row. Days count where the member has a return
    and the fund has both of its own. A correlation is NULL for fewer than two days
    or when either side never varies.
    """
    returns = with_returns(clean_bars(bars)).select("ticker", "dt", "trail", "fwd")
    target = returns.where((F.col("ticker") == fund) & F.col("trail").isNotNull() & F.col("fwd").isNotNull())
    days = returns.where("trail IS NOT NULL").select("ticker", "dt", "trail").join(
        target.select("dt", F.col("trail").alias("same"), F.col("fwd").alias("next")), "dt"
    )

    def correlation(other: str) -> Column:
        varies = (F.min("trail") < F.max("trail")) & (F.min(other) < F.max(other))
        return F.when(varies, F.corr("trail", other))

    found = days.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_days"), correlation("same").alias("same_day"), correlation("next").alias("next_day"))
    return members.join(found, "ticker", "left").select("ticker", F.coalesce("n_days", F.lit(0)).alias("n_days"), "same_day", "next_day")
