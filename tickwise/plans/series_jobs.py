"""Series jobs over a folder of tables: returns, positions, universes, pivots."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import series as S
from tickwise.sources.published import publish_tables, read_published
from tickwise.sources.tables import read_table, shared_dir, work_dir


def trailing_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.trailing_returns(read_table(spark, tables_dir, "bars"))


def forward_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.forward_returns(read_table(spark, tables_dir, "bars"))


def adjusted_trailing_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.adjusted_trailing_returns(read_table(spark, tables_dir, "bars"))


def row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.bar_positions(read_table(spark, tables_dir, "bars"))


def select_range(spark: SparkSession, tables_dir: str, after: str = S.MODEL_AFTER, before: str = S.MODEL_BEFORE) -> DataFrame:
    return S.select_range(S.trailing_returns(read_table(spark, tables_dir, "bars")), after, before)


def restrict_universe(spark: SparkSession, tables_dir: str, kind: str | None = None) -> DataFrame:
    return S.restrict_universe(read_table(spark, tables_dir, "bars"), read_table(spark, tables_dir, "symbols"), kind)


def first_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.first_dates(read_table(spark, tables_dir, "bars"))


def history_filter(spark: SparkSession, tables_dir: str, cutoff: str = "2003-01-01") -> DataFrame:
    return S.history_filter(read_table(spark, tables_dir, "bars"), read_table(spark, tables_dir, "symbols"), cutoff)


def direction_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.direction_label(read_table(spark, tables_dir, "bars"))


def align_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.align_labels(read_table(spark, tables_dir, "bars"))


def pivot_wide_returns(spark: SparkSession, tables_dir: str, tickers: Sequence[str] | None = None) -> DataFrame:
    """Long form of the date-by-ticker matrix, by date and ticker; default tickers are the funds."""
    if tickers is None:
        listed = S.universe(read_table(spark, tables_dir, "symbols"), "fund")
    else:
        listed = spark.createDataFrame([(t,) for t in tickers], "ticker string")
    r = S.trailing_returns(read_table(spark, tables_dir, "bars"))
    return S.pivot_long(r, listed).orderBy("dt", "ticker")


def feature_vectors(spark: SparkSession, tables_dir: str, tickers: Sequence[str] | None = None) -> DataFrame:
    """Per date, the trailing returns of all members, or of ``tickers`` in their order, as one float vector."""
    if tickers is None:
        layout = S.positions(S.universe(read_table(spark, tables_dir, "symbols"), "member"))
    else:
        layout = spark.createDataFrame([(t, i, len(tickers)) for i, t in enumerate(tickers)], "ticker string, pos int, width int")
    r = S.trailing_returns(read_table(spark, tables_dir, "bars"))
    return S.feature_vectors(r, layout)


def build_return_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish member_trailing, fund_trailing and fund_forward together under ``out_dir``.

    The three tables replace their previous versions in one step: readers that use
    ``read_published`` see all old or all new ones. Kinds come from the symbol list
    (trimmed tickers); bars of unlisted tickers are ignored. The returns are
    computed in one window pass over the cleaned, kind-tagged bars, which is
    persisted once and feeds all three writes.
    """
    out = out_dir or work_dir(spark, "return_tables")
    bars = S.clean_bars(read_table(spark, tables_dir, "bars"))
    kinds = read_table(spark, tables_dir, "symbols").select(
        S.trimmed("ticker").alias("ticker"), "kind"
    ).groupBy("ticker").agg(F.min("kind").alias("kind"))
    tagged = S.with_returns(bars.join(kinds, "ticker", "inner")).select("ticker", "dt", "kind", "trail", "fwd")
    shared_dir(spark)
    tagged = tagged.checkpoint(eager=True)
    parts = {"member_trailing": ("member", "trail"), "fund_trailing": ("fund", "trail"), "fund_forward": ("fund", "fwd")}
    tables = {name: tagged.where(F.col("kind") == kind).select("dt", "ticker", F.col(ret).alias("ret")) for name, (kind, ret) in parts.items()}
    publish_tables(spark, tables, out)
    back = [df.select(F.lit(name).alias("table"), "ticker", "dt", "ret") for name, df in read_published(spark, out, list(parts)).items()]
    return reduce(DataFrame.unionByName, back)


# DuckDB statements (tables as views under their names) stating what the
# jobs above return; tests compare each job with its statement.

CLEAN_BARS_SQL = """
clean AS (
  SELECT * FROM (SELECT DISTINCT ticker, dt, open, high, low, close, volume, adj_close FROM bars) d
  QUALIFY count(*) OVER (PARTITION BY ticker, dt) = 1
)"""

BAR_RETURNS_SQL = "WITH" + CLEAN_BARS_SQL + """,
nb AS (
  SELECT ticker, dt, CAST(close AS DOUBLE) AS c, CAST(adj_close AS DOUBLE) AS a,
         lag(CAST(close AS DOUBLE)) OVER w AS p, lead(CAST(close AS DOUBLE)) OVER w AS nx,
         lag(CAST(adj_close AS DOUBLE)) OVER w AS pa,
         row_number() OVER w - 1 AS pos
  FROM clean WINDOW w AS (PARTITION BY ticker ORDER BY dt)
),
rets AS (
  SELECT ticker, dt, pos,
         CASE WHEN p > 0 THEN (c - p) / p END AS trail,
         CASE WHEN nx > 0 AND c <> 0 THEN (nx - c) / c END AS fwd,
         CASE WHEN pa > 0 THEN (a - pa) / pa END AS adj_trail
  FROM nb
)"""

TRAILING_RETURNS_SQL = BAR_RETURNS_SQL + "\nSELECT dt, ticker, trail AS ret FROM rets"
FORWARD_RETURNS_SQL = BAR_RETURNS_SQL + "\nSELECT dt, ticker, fwd AS ret FROM rets"
ADJUSTED_TRAILING_RETURNS_SQL = BAR_RETURNS_SQL + "\nSELECT dt, ticker, adj_trail AS ret FROM rets"
ROW_INDEX_SQL = BAR_RETURNS_SQL + "\nSELECT ticker, dt, CAST(pos AS BIGINT) AS idx FROM rets"
SELECT_RANGE_SQL = BAR_RETURNS_SQL + """
SELECT dt, ticker, trail AS ret FROM rets WHERE dt > DATE '1998-12-22' AND dt < DATE '2017-02-28'"""

TRIMMED_SYMBOLS_SQL = """
syms AS (SELECT DISTINCT regexp_replace(ticker, '^\\s+|\\s+$', '', 'g') AS ticker, kind FROM symbols)"""

RESTRICT_UNIVERSE_SQL = "WITH" + TRIMMED_SYMBOLS_SQL + """
SELECT ticker, dt, open, high, low, close, volume, adj_close FROM bars
WHERE ticker IN (SELECT ticker FROM syms)"""

FIRST_DATES_SQL = """
SELECT ticker, min(dt) AS min_dt, max(dt) AS max_dt, count(*) AS n_rows,
       count(DISTINCT dt) AS n_days, count(*) FILTER (WHERE close IS NULL) AS n_null_close
FROM bars GROUP BY ticker"""

HISTORY_FILTER_SQL = BAR_RETURNS_SQL + "," + TRIMMED_SYMBOLS_SQL + """,
m AS (SELECT r.* FROM rets r WHERE r.ticker IN (SELECT ticker FROM syms WHERE kind = 'member')),
early AS (SELECT ticker FROM m GROUP BY ticker HAVING min(dt) <= DATE '2003-01-01')
SELECT dt, ticker, trail AS ret FROM m WHERE dt > DATE '2003-01-01' AND ticker IN (SELECT ticker FROM early)"""

DIRECTION_LABEL_SQL = BAR_RETURNS_SQL + """
SELECT ticker, dt, CAST(CASE WHEN fwd > 0 THEN 1 WHEN fwd <= 0 THEN 0 END AS INTEGER) AS label FROM rets"""

MODEL_ROWS_SQL = BAR_RETURNS_SQL + """,
kept AS (
  SELECT ticker, dt, trail, fwd,
         row_number() OVER (PARTITION BY ticker ORDER BY dt) - 1 AS idx,
         count(*) OVER (PARTITION BY ticker) AS n
  FROM rets WHERE dt > DATE '1998-12-22' AND dt < DATE '2017-02-28'
)"""

ALIGN_LABELS_SQL = MODEL_ROWS_SQL + "\nSELECT ticker, dt, trail AS feature, fwd AS label FROM kept"

PIVOT_WIDE_RETURNS_SQL = BAR_RETURNS_SQL + "," + TRIMMED_SYMBOLS_SQL + """,
listed AS (SELECT DISTINCT ticker FROM syms WHERE kind = 'fund'),
days AS (SELECT DISTINCT dt FROM rets WHERE ticker IN (SELECT ticker FROM listed))
SELECT d.dt, l.ticker, r.trail AS ret
FROM days d CROSS JOIN listed l LEFT JOIN rets r ON r.dt = d.dt AND r.ticker = l.ticker"""

BUILD_RETURN_TABLES_SQL = BAR_RETURNS_SQL + "," + TRIMMED_SYMBOLS_SQL + """,
k AS (SELECT ticker, min(kind) AS kind FROM syms GROUP BY ticker),
t AS (SELECT r.*, k.kind FROM rets r JOIN k USING (ticker))
SELECT 'member_trailing' AS "table", ticker, dt, trail AS ret FROM t WHERE kind = 'member'
UNION ALL SELECT 'fund_trailing', ticker, dt, trail FROM t WHERE kind = 'fund'
UNION ALL SELECT 'fund_forward', ticker, dt, fwd FROM t WHERE kind = 'fund'"""
