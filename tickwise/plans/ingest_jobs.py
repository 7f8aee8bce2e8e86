"""Ingest jobs: landed quote lines to typed bars, stores and text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.series import universe
from tickwise.schemas import BAR_VALUES
from tickwise.sources import bar_table as B
from tickwise.sources import bars_csv as C
from tickwise.sources import predictions_store as P
from tickwise.sources import quotes as Q
from tickwise.sources.published import publish_tables, read_published
from tickwise.sources.tables import read_table, work_dir


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quote_lines")


def read_quote_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.read_quote_files(_lines(spark, tables_dir))


def parse_quote_lines(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    return Q.parse_quote_lines(_lines(spark, tables_dir), strict)


def quarantine_bad_quote_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.quarantine_bad_quote_lines(_lines(spark, tables_dir))


def landed_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.landed_file_summary(_lines(spark, tables_dir))


def late_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.late_landed_files(_lines(spark, tables_dir))


def adj_close_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.adj_close_revisions(_lines(spark, tables_dir))


def bar_version_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every version of each landed bar with the time it was current, and return the table read back."""
    out = out_dir or work_dir(spark, "bar_versions")
    publish_tables(spark, {"bar_versions": Q.bar_versions(_lines(spark, tables_dir))}, out)
    return read_published(spark, out, ["bar_versions"])["bar_versions"]


def refetch_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers that never landed in good form, or lost days to malformed lines."""
    return Q.refetch_list(_lines(spark, tables_dir), universe(read_table(spark, tables_dir, "symbols")))


def ingest_landing(spark: SparkSession, lines: DataFrame, out_dir: str, buckets: int = B.BUCKETS) -> DataFrame:
    """Quarantine malformed lines, then replace the bar table with the landing.

    Writes ``<out_dir>/quarantine`` and ``<out_dir>/bars`` (bucketed by
    ticker); returns the bar table read back, with the winning fetch_id.
    """
    Q.quarantine_bad_quote_lines(lines).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    B.write_bar_table(Q.latest_quote_bars(lines), f"{out_dir}/bars", buckets)
    return B.read_bar_table(spark, f"{out_dir}/bars").select("ticker", "dt", *BAR_VALUES, "fetch_id")


def ingest_quote_landing(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One bar per (ticker, dt) from all landed lines, latest download winning."""
    return ingest_landing(spark, _lines(spark, tables_dir), out_dir or work_dir(spark, "ingest"))


def upsert_landing(spark: SparkSession, table_path: str, lines: DataFrame, out_dir: str, buckets: int = B.BUCKETS) -> DataFrame:
    """Merge the landing's newest bars into the bar table at ``table_path``.

    Malformed landed lines go to ``<out_dir>/quarantine`` and stored keys
    that carry conflicting rows (dropped by the merge) to
    ``<out_dir>/conflicting_stored_keys``. Only the ticker buckets that the
    landing touches are rewritten. Returns the whole table read back with its
    ``source`` column.
    """
    Q.quarantine_bad_quote_lines(lines).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    B.conflicting_keys(B.read_bar_table(spark, table_path)).write.mode("overwrite").parquet(f"{out_dir}/conflicting_stored_keys")
    B.merge_into(spark, table_path, Q.latest_quote_bars(lines), B.upsert, buckets)
    return B.read_bar_table(spark, table_path).select("ticker", "dt", *BAR_VALUES, "source")


def write_bars_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Write the stored bars as headerless text and return the lines read back."""
    path = f"{out_dir or work_dir(spark, 'bars_csv')}/bars_text"
    C.write_bars_csv(read_table(spark, tables_dir, "bars"), path, mode)
    return C.read_lines(spark, path)


def read_bars_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Round trip: write the stored bars as text, then bulk-load them strictly."""
    path = f"{out_dir or work_dir(spark, 'bars_csv')}/bars_text"
    C.write_bars_csv(read_table(spark, tables_dir, "bars"), path, "overwrite")
    return C.read_bars_csv(spark, path)


def write_predictions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store accepted runs one folder each and return the rows read back."""
    root = f"{out_dir or work_dir(spark, 'prediction_store')}/predictions"
    rejected = P.write_predictions(spark, read_table(spark, tables_dir, "predictions"), root)
    if rejected:
        spark.createDataFrame([(r,) for r in rejected], "run_id string").write.mode("overwrite").parquet(f"{root}_rejected")
    return P.read_predictions(spark, root)


# DuckDB statements of the ingest jobs.

CLASSIFIED_LINES_SQL = r"""
WITH t AS (
  SELECT *,
         regexp_extract(file_name, '(?:^|/)landing/([^/]+)/([0-9]{8}T[0-9]{6})_([0-9A-Fa-f]{16})\.csv$', 1) AS ticker,
         regexp_extract(file_name, '(?:^|/)landing/([^/]+)/([0-9]{8}T[0-9]{6})_([0-9A-Fa-f]{16})\.csv$', 2) AS stamp,
         regexp_extract(file_name, '(?:^|/)landing/([^/]+)/([0-9]{8}T[0-9]{6})_([0-9A-Fa-f]{16})\.csv$', 3) AS fetch_hex,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS body
  FROM quote_lines
),
s AS (SELECT *, string_split(body, ',') AS f, strptime(stamp, '%Y%m%dT%H%M%S') AS fetched_at FROM t),
c AS (
  SELECT *,
         CASE
           WHEN f[1] = 'Date' THEN NULL
           WHEN body = '' THEN 'empty'
           WHEN len(f) <> 7 THEN 'field_count'
           WHEN NOT regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(f[1], '%Y-%m-%d') IS NULL THEN 'bad_date'
           WHEN NOT (regexp_full_match(f[2], '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?')
                 AND regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[5], '-?[0-9]+(\.[0-9]+)?')
                 AND regexp_full_match(f[6], '-?[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[7], '-?[0-9]+(\.[0-9]+)?'))
             THEN 'bad_number'
         END AS reason
  FROM s
),
k AS (
  SELECT *, CASE WHEN f[1] = 'Date' THEN 'header' WHEN reason IS NULL THEN 'data' ELSE 'malformed' END AS kind
  FROM c
),
good AS (
  SELECT ticker, CAST(f[1] AS DATE) AS dt,
         CAST(f[2] AS DECIMAL(24,6)) AS open, CAST(f[3] AS DECIMAL(24,6)) AS high,
         CAST(f[4] AS DECIMAL(24,6)) AS low, CAST(f[5] AS DECIMAL(24,6)) AS close,
         CAST(f[6] AS DECIMAL(24,6)) AS volume, CAST(f[7] AS DECIMAL(24,6)) AS adj_close,
         file_name, line_no, fetch_id, fetched_at, landed_at, body
  FROM k WHERE kind = 'data'
)"""

READ_QUOTE_FILES_SQL = CLASSIFIED_LINES_SQL + """
SELECT ticker, fetched_at, fetch_hex, file_name, line_no, line FROM s"""

PARSE_QUOTE_LINES_SQL = CLASSIFIED_LINES_SQL + """
SELECT ticker, dt, open, high, low, close, volume, adj_close, file_name, line_no FROM good"""

QUARANTINE_BAD_QUOTE_LINES_SQL = CLASSIFIED_LINES_SQL + """
SELECT file_name, line_no, ticker, line, reason FROM k WHERE kind = 'malformed'"""

LATEST_BARS_SQL = CLASSIFIED_LINES_SQL + """,
win AS (
  SELECT * FROM good
  QUALIFY row_number() OVER (PARTITION BY ticker, dt ORDER BY fetched_at DESC, file_name DESC, line_no ASC) = 1
)"""

INGEST_QUOTE_LANDING_SQL = LATEST_BARS_SQL + """
SELECT ticker, dt, open, high, low, close, volume, adj_close, fetch_id FROM win"""

UPSERT_LANDING_INTO_BARS_SQL = LATEST_BARS_SQL + """,
st AS (
  SELECT * FROM (SELECT DISTINCT ticker, dt, open, high, low, close, volume, adj_close FROM bars) d
  QUALIFY count(*) OVER (PARTITION BY ticker, dt) = 1
)
SELECT coalesce(w.ticker, st.ticker) AS ticker, coalesce(w.dt, st.dt) AS dt,
       CASE WHEN w.ticker IS NOT NULL THEN w.open ELSE st.open END AS open,
       CASE WHEN w.ticker IS NOT NULL THEN w.high ELSE st.high END AS high,
       CASE WHEN w.ticker IS NOT NULL THEN w.low ELSE st.low END AS low,
       CASE WHEN w.ticker IS NOT NULL THEN w.close ELSE st.close END AS close,
       CASE WHEN w.ticker IS NOT NULL THEN w.volume ELSE st.volume END AS volume,
       CASE WHEN w.ticker IS NOT NULL THEN w.adj_close ELSE st.adj_close END AS adj_close,
       CASE WHEN w.ticker IS NOT NULL THEN 'landing' ELSE 'stored' END AS source
FROM win w FULL OUTER JOIN st ON w.ticker = st.ticker AND w.dt = st.dt"""

STREAM_QUOTE_INGEST_SQL = INGEST_QUOTE_LANDING_SQL

STREAM_TRAILING_RETURNS_SQL = LATEST_BARS_SQL + """,
nb AS (SELECT ticker, dt, CAST(close AS DOUBLE) AS c, lag(CAST(close AS DOUBLE)) OVER (PARTITION BY ticker ORDER BY dt) AS p FROM win)
SELECT ticker, dt, CASE WHEN p > 0 THEN (c - p) / p END AS ret FROM nb"""

LANDED_FILE_SUMMARY_SQL = CLASSIFIED_LINES_SQL + """
SELECT file_name, min(ticker) AS ticker, min(fetch_id) AS fetch_id, min(fetched_at) AS fetched_at,
       min(landed_at) AS landed_at, count(*) AS n_lines,
       count(*) FILTER (WHERE kind = 'header') AS n_headers,
       count(*) FILTER (WHERE kind = 'data') AS n_data,
       count(*) FILTER (WHERE kind = 'malformed') AS n_malformed,
       count(DISTINCT body) FILTER (WHERE kind = 'data') AS n_data_distinct,
       min(try_cast(f[1] AS DATE)) FILTER (WHERE kind = 'data') AS first_dt,
       max(try_cast(f[1] AS DATE)) FILTER (WHERE kind = 'data') AS last_dt,
       bool_or(ends_with(line, chr(13))) AS crlf
FROM k GROUP BY file_name"""

LATE_LANDED_FILES_SQL = CLASSIFIED_LINES_SQL + """,
files AS (SELECT file_name, min(ticker) AS ticker, min(fetched_at) AS fetched_at, min(landed_at) AS landed_at FROM s GROUP BY file_name),
late AS (
  SELECT a.file_name, count(*) AS n_newer_landed_before
  FROM files a JOIN files b ON a.ticker = b.ticker AND b.fetched_at > a.fetched_at AND b.landed_at < a.landed_at
  GROUP BY a.file_name
)
SELECT f.file_name, f.ticker, f.fetched_at, f.landed_at, l.n_newer_landed_before,
       CAST(floor(epoch_us(f.landed_at) / 1e6 - epoch_us(f.fetched_at) / 1e6) AS BIGINT) AS delay_seconds
FROM files f JOIN late l USING (file_name)"""

ADJ_CLOSE_REVISIONS_SQL = LATEST_BARS_SQL + """,
g AS (
  SELECT ticker, dt, count(DISTINCT file_name) AS n_files, count(DISTINCT adj_close) AS n_values,
         min(adj_close) AS min_adj, max(adj_close) AS max_adj
  FROM good GROUP BY ticker, dt HAVING count(DISTINCT adj_close) >= 2
)
SELECT g.*, w.adj_close AS latest_adj FROM g JOIN win w USING (ticker, dt)"""

WRITE_BARS_CSV_SQL = """
SELECT concat_ws(',', coalesce(ticker, '\\N'), coalesce(strftime(dt, '%Y-%m-%d'), '\\N'),
       coalesce(CAST(open AS VARCHAR), '\\N'), coalesce(CAST(high AS VARCHAR), '\\N'),
       coalesce(CAST(low AS VARCHAR), '\\N'), coalesce(CAST(close AS VARCHAR), '\\N'),
       coalesce(CAST(volume AS VARCHAR), '\\N'), coalesce(CAST(adj_close AS VARCHAR), '\\N')) AS line
FROM bars"""

READ_BARS_CSV_SQL = "SELECT ticker, dt, open, high, low, close, volume, adj_close FROM bars"

WRITE_PREDICTIONS_SQL = """
WITH bad AS (SELECT DISTINCT run_id FROM predictions GROUP BY run_id, ticker, dt HAVING count(*) > 1)
SELECT run_id, ticker, dt, idx, split, ret, CASE WHEN isnan(prediction) THEN NULL ELSE prediction END AS prediction
FROM predictions WHERE run_id NOT IN (SELECT run_id FROM bad)"""

BAR_VERSION_HISTORY_SQL = CLASSIFIED_LINES_SQL + """,
l AS (
  SELECT *, row(open, high, low, close, volume, adj_close) AS v FROM good
  QUALIFY row_number() OVER (PARTITION BY ticker, dt, fetched_at ORDER BY file_name DESC, line_no) = 1
),
b AS (SELECT * FROM l QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY ticker, dt ORDER BY fetched_at))
SELECT ticker, dt, CAST(row_number() OVER w AS INTEGER) AS version, open, high, low, close, volume, adj_close,
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM b WINDOW w AS (PARTITION BY ticker, dt ORDER BY fetched_at)"""

REFETCH_LIST_SQL = CLASSIFIED_LINES_SQL + """,
d AS (
  SELECT ticker, file_name, kind,
         CASE WHEN kind <> 'header' AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f[1], '%Y-%m-%d') AS DATE) END AS day
  FROM k
),
g AS (SELECT ticker, day, bool_or(kind = 'data') AS good FROM d WHERE day IS NOT NULL GROUP BY ticker, day),
per AS (
  SELECT ticker, max(day) FILTER (WHERE good) AS last_dt, count(*) FILTER (WHERE NOT good) AS n_lost,
         min(day) FILTER (WHERE NOT good) AS first_lost, max(day) FILTER (WHERE NOT good) AS last_lost
  FROM g GROUP BY ticker
),
a AS (SELECT DISTINCT ticker FROM d UNION SELECT regexp_replace(ticker, '^\\s+|\\s+$', '', 'g') FROM symbols),
n AS (SELECT ticker, count(DISTINCT file_name) AS n_files FROM d GROUP BY ticker)
SELECT a.ticker, coalesce(n_files, 0) AS n_files, last_dt, coalesce(n_lost, 0) AS n_lost, first_lost, last_lost
FROM a LEFT JOIN n USING (ticker) LEFT JOIN per USING (ticker) WHERE last_dt IS NULL OR n_lost > 0"""
