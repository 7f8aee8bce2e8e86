"""Sample jobs over a folder of tables: windows, splits, roles and sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators import samples as M
from tickwise.operators import series as S
from tickwise.plans.series_jobs import BAR_RETURNS_SQL, MODEL_ROWS_SQL, TRIMMED_SYMBOLS_SQL
from tickwise.sources.tables import read_table, shared_dir


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bars")


def split_sizes(spark: SparkSession, tables_dir: str, fraction: float = M.TRAIN_FRACTION) -> DataFrame:
    return M.split_sizes(_bars(spark, tables_dir), fraction)


def lookback_windows(spark: SparkSession, tables_dir: str, steps: int = 5) -> DataFrame:
    return M.lookback_windows(_bars(spark, tables_dir), steps)


def supervised_samples(spark: SparkSession, tables_dir: str, steps: int = 5) -> DataFrame:
    return M.supervised_samples(_bars(spark, tables_dir), steps)


def direction_samples(spark: SparkSession, tables_dir: str, steps: int = 5) -> DataFrame:
    return M.direction_samples(_bars(spark, tables_dir), steps)


def chronological_split(spark: SparkSession, tables_dir: str, steps: int = 2, fraction: float = M.TRAIN_FRACTION) -> DataFrame:
    return M.chronological_split(_bars(spark, tables_dir), steps, fraction)


def validation_tail(spark: SparkSession, tables_dir: str, steps: int = 2, fraction: float = M.VALIDATION_FRACTION) -> DataFrame:
    return M.validation_tail(_bars(spark, tables_dir), steps, fraction)


def single_step_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.single_step_samples(_bars(spark, tables_dir))


def lookback_sample_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.lookback_sample_sizes(_bars(spark, tables_dir))


def fund_member_feature_samples(
    spark: SparkSession, tables_dir: str, cutoff: str = "2003-01-01", fund: str = "qzvf"
) -> DataFrame:
    """Forecast the fund's next-day return from long-history members' returns.

    Members are listed members whose first cleaned bar is on or before the
    cutoff, in code-point order; each sample is one step of one value per
    member on the fund's date (NULL where the member has none). One cleaned
    return pass over all tickers also carries each ticker's first date; it is
    stored, and the member and fund branches read it.
    """
    shared_dir(spark)
    bars = S.clean_bars(_bars(spark, tables_dir))
    r = S.with_returns(bars, trailing="ret", forward="fwd").withColumn(
        "start", F.min("dt").over(Window.partitionBy("ticker"))
    ).select("ticker", "dt", "ret", "fwd", "start").checkpoint()
    members = S.universe(read_table(spark, tables_dir, "symbols"), "member")
    early = r.where(F.col("start") <= F.lit(cutoff).cast("date")).join(members, "ticker", "left_semi")
    target = r.where((F.col("ticker") == fund) & (F.col("dt") > F.lit(cutoff).cast("date")) & F.col("fwd").isNotNull())
    return M.vector_samples(target.select("ticker", "dt", "fwd"), early.select("dt", "ticker", "ret")).select(
        "dt", "x", "label", "split"
    )


# DuckDB statements of the sample jobs, built on the series statements.


def _window_sql(steps: int, label: str | None, split: bool, need_label: bool) -> str:
    """Statement of lookback samples of ``steps`` trailing returns per ticker."""
    lags = ", ".join(f"lag(trail, {k}) OVER s AS l{k}" for k in range(steps))
    x = "[" + ", ".join(f"[CAST(l{k} AS FLOAT)]" for k in range(steps - 1, -1, -1)) + "]"
    complete = " AND ".join(f"l{k} IS NOT NULL" for k in range(steps))
    cols = f"ticker, dt, idx, {x} AS x"
    if label == "float":
        cols += ", CAST(fwd AS FLOAT) AS label"
    elif label == "int":
        cols += ", CAST(CASE WHEN CAST(fwd AS FLOAT) > 0 THEN 1 ELSE 0 END AS INTEGER) AS label"
    if split:
        cols += f", CASE WHEN idx - {steps - 1} < floor(n * CAST(0.67 AS DOUBLE)) THEN 'train' ELSE 'test' END AS split"
    cond = f"idx >= {steps - 1} AND {complete}" + (" AND fwd IS NOT NULL" if need_label else "")
    return MODEL_ROWS_SQL + f""",
win AS (SELECT *, {lags} FROM kept WINDOW s AS (PARTITION BY ticker ORDER BY dt))
SELECT {cols} FROM win WHERE {cond}"""


LOOKBACK_WINDOWS_SQL = _window_sql(5, None, False, False)
SUPERVISED_SAMPLES_SQL = _window_sql(5, "float", True, True)
DIRECTION_SAMPLES_SQL = _window_sql(5, "int", True, True)
SINGLE_STEP_SAMPLES_SQL = _window_sql(1, "float", True, True)

SPLIT_SIZES_SQL = MODEL_ROWS_SQL + """
SELECT ticker, CAST(count(*) AS BIGINT) AS n,
       CAST(floor(count(*) * CAST(0.67 AS DOUBLE)) AS BIGINT) AS train_size,
       CAST(count(*) - floor(count(*) * CAST(0.67 AS DOUBLE)) AS BIGINT) AS test_size
FROM kept GROUP BY ticker"""

_COMPLETE2_SQL = MODEL_ROWS_SQL + """,
win AS (SELECT *, lag(trail, 1) OVER s AS l1 FROM kept WINDOW s AS (PARTITION BY ticker ORDER BY dt)),
smp AS (
  SELECT ticker, dt, idx,
         CASE WHEN idx - 1 < floor(n * CAST(0.67 AS DOUBLE)) THEN 'train' ELSE 'test' END AS split
  FROM win WHERE idx >= 1 AND l1 IS NOT NULL AND trail IS NOT NULL AND fwd IS NOT NULL
)"""

CHRONOLOGICAL_SPLIT_SQL = _COMPLETE2_SQL + "\nSELECT ticker, dt, idx, split FROM smp"

VALIDATION_TAIL_SQL = _COMPLETE2_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, split ORDER BY dt) - 1 AS k,
         count(*) OVER (PARTITION BY ticker, split) AS m
  FROM smp
)
SELECT ticker, dt,
       CASE WHEN split <> 'train' THEN 'test'
            WHEN k < floor(m * (1.0 - CAST(0.1 AS DOUBLE))) THEN 'fit' ELSE 'validation' END AS role
FROM ranked"""

LOOKBACK_SAMPLE_SIZES_SQL = MODEL_ROWS_SQL + """,
win AS (
  SELECT *, lag(trail, 1) OVER s AS l1, lag(trail, 2) OVER s AS l2, lag(trail, 3) OVER s AS l3,
         lag(trail, 4) OVER s AS l4
  FROM kept WINDOW s AS (PARTITION BY ticker ORDER BY dt)
),
ts AS (SELECT unnest([1, 2, 5]) AS t),
flags AS (
  SELECT w.ticker, ts.t, w.n,
         (w.idx >= ts.t - 1 AND w.fwd IS NOT NULL AND w.trail IS NOT NULL
          AND (ts.t < 2 OR w.l1 IS NOT NULL)
          AND (ts.t < 5 OR (w.l2 IS NOT NULL AND w.l3 IS NOT NULL AND w.l4 IS NOT NULL))) AS ok,
         w.idx
  FROM win w CROSS JOIN ts
),
agg AS (
  SELECT ticker, t, max(n) AS n, count(*) FILTER (WHERE ok) AS samples,
         count(*) FILTER (WHERE ok AND idx - (t - 1) < floor(n * CAST(0.67 AS DOUBLE))) AS train
  FROM flags GROUP BY ticker, t
)
SELECT ticker, CAST(t AS INTEGER) AS t, CAST(n AS BIGINT) AS n, CAST(samples AS BIGINT) AS samples,
       CAST(train AS BIGINT) AS train,
       CAST(floor(train * (1.0 - CAST(0.1 AS DOUBLE))) AS BIGINT) AS fitted,
       CAST(train - floor(train * (1.0 - CAST(0.1 AS DOUBLE))) AS BIGINT) AS validation,
       CAST(samples - train AS BIGINT) AS test
FROM agg"""

FEATURE_VECTORS_SQL = BAR_RETURNS_SQL + "," + TRIMMED_SYMBOLS_SQL + """,
listed AS (SELECT DISTINCT ticker FROM syms WHERE kind = 'member'),
days AS (SELECT DISTINCT dt FROM rets WHERE ticker IN (SELECT ticker FROM listed)),
grid AS (
  SELECT d.dt, l.ticker, CAST(r.trail AS FLOAT) AS v
  FROM days d CROSS JOIN listed l LEFT JOIN rets r ON r.dt = d.dt AND r.ticker = l.ticker
)
SELECT dt, list(v ORDER BY ticker) AS features FROM grid GROUP BY dt"""

FUND_MEMBER_FEATURE_SAMPLES_SQL = BAR_RETURNS_SQL + "," + TRIMMED_SYMBOLS_SQL + """,
mem AS (
  SELECT ticker FROM rets WHERE ticker IN (SELECT ticker FROM syms WHERE kind = 'member')
  GROUP BY ticker HAVING min(dt) <= DATE '2003-01-01'
),
fund AS (
  SELECT dt, fwd, row_number() OVER (ORDER BY dt) - 1 AS pos, count(*) OVER () AS n
  FROM rets WHERE ticker = 'qzvf' AND dt > DATE '2003-01-01' AND fwd IS NOT NULL
),
grid AS (
  SELECT f.dt, m.ticker, CAST(r.trail AS FLOAT) AS v
  FROM fund f CROSS JOIN mem m LEFT JOIN rets r ON r.dt = f.dt AND r.ticker = m.ticker
),
vec AS (SELECT dt, list(v ORDER BY ticker) AS feats FROM grid GROUP BY dt)
SELECT f.dt, [coalesce(v.feats, [])] AS x, CAST(f.fwd AS FLOAT) AS label,
       CASE WHEN pos < floor(n * CAST(0.67 AS DOUBLE)) THEN 'train' ELSE 'test' END AS split
FROM fund f LEFT JOIN vec v USING (dt)"""
