"""Landed quote downloads: tagging, parsing, quarantine and latest-wins bars.

A landed file is one download of one ticker, ``landing/<ticker>/<yyyymmdd
Thhmmss>_<16 hex>.csv``, newest date first, starting with the header
``Date,Open,High,Low,Close,Volume,Adj Close``. The ticker and fetch time are
known only from the file name. Every rule here is a column expression, so
parsing runs inside whole-stage code generation; only the choice of the
winning line per (ticker, dt) needs a shuffle, and it combines map-side first,
which keeps a ticker that is downloaded over and over from swamping one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.schemas import BAR_VALUES, PRICE

FILE_PATTERN = r"(?:^|/)landing/([^/]+)/([0-9]{8}T[0-9]{6})_([0-9A-Fa-f]{16})\.csv$"
HEADER_FIELD = "Date"
FIELDS = 7
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
#: A well-formed data line as one pattern: a date, then six plain numbers.
DATA_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(,-?[0-9]+(\.[0-9]+)?){6}\z"


def _valid_name(file_name: Column) -> Column:
    return file_name.rlike(FILE_PATTERN)


def _base(file_name: Column) -> Column:
    return F.substring_index(file_name, "/", -1)


def ticker_of(file_name: Column) -> Column:
    """The path segment before the file, exactly as written."""
    return F.when(_valid_name(file_name), F.substring_index(F.substring_index(file_name, "/", -2), "/", 1))


def fetched_at_of(file_name: Column) -> Column:
    """Fetch time in the file name, read as UTC whatever the session zone."""
    b = _base(file_name)

    def num(pos: int, n: int) -> Column:
        return F.substring(b, pos, n).cast("int")

    return F.when(
        _valid_name(file_name),
        F.make_timestamp(num(1, 4), num(5, 2), num(7, 2), num(10, 2), num(12, 2), num(14, 2), F.lit("UTC")),
    )


def fetch_hex_of(file_name: Column) -> Column:
    return F.when(_valid_name(file_name), F.substring(_base(file_name), 17, 16))


def fetch_id_of(fetch_hex: Column) -> Column:
    """Signed 64-bit value whose bit pattern is the sixteen hex digits."""
    u = F.conv(fetch_hex, 16, 10).cast("decimal(20,0)")
    two63 = F.lit(str(2**63)).cast("decimal(20,0)")
    two64 = F.lit(str(2**64)).cast("decimal(21,0)")
    return F.when(u >= two63, u - two64).otherwise(u).cast("bigint")


def tag_quote_lines(lines: DataFrame) -> DataFrame:
    """Add ticker, fetched_at and fetch_hex taken from each line's file name."""
    fn = F.col("file_name")
    return lines.withColumns(
        {"ticker": ticker_of(fn), "fetched_at": fetched_at_of(fn), "fetch_hex": fetch_hex_of(fn)}
    )


def read_quote_files(lines: DataFrame) -> DataFrame:
    """Landed lines tagged with ticker and fetch time; no line dropped or changed."""
    t = tag_quote_lines(lines)
    return t.select("ticker", "fetched_at", "fetch_hex", "file_name", "line_no", "line")


def scan_landing(spark: SparkSession, path: str) -> DataFrame:
    """Scan landed CSV files under ``path`` into the quote line table.

    Each file is read whole (one download is at most a few hundred kilobytes)
    so that line positions are exact; a final line terminator does not make an
    extra empty line, and carriage returns are kept as written.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .text(path, wholetext=True)
        .select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("landed_at"))
    )
    body = F.when(F.col("value").endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(F.col("value"))
    exploded = raw.select(
        F.regexp_extract("path", r"(landing/[^/]+/[^/]+)$", 1).alias("file_name"),
        "landed_at",
        F.posexplode(F.split(body, "\n", -1)).alias("line_no", "line"),
    )
    return exploded.select(
        "file_name",
        fetch_id_of(fetch_hex_of(F.col("file_name"))).alias("fetch_id"),
        F.col("line_no").cast("int").alias("line_no"),
        "line",
        "landed_at",
    )


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def classify_quote_lines(lines: DataFrame) -> DataFrame:
    """Tag lines and classify each as header, data or malformed, with a reason.

    Adds ticker, fetched_at, body (line without its trailing carriage return),
    kind, reason and, for data lines, dt and the six prices as decimal(24,6).
    A line is data when the whole body matches one pattern (a yyyy-mm-dd date
    and six plain numbers, seven fields in all) and the date exists; that
    single test is what filters push down to, and the line is split into
    fields only where values or reasons are needed. Reasons, first that
    applies: empty, field_count, bad_date, bad_number.
    """
    t = tag_quote_lines(lines).withColumn("body", strip_cr(F.col("line")))
    body = F.col("body")
    first = F.substring_index(body, ",", 1)
    is_header = first == HEADER_FIELD
    day = F.substring(body, 1, 10).try_cast("date")
    is_data = body.rlike(DATA_PATTERN) & day.isNotNull()
    kind = F.when(is_header, "header").when(is_data, "data").otherwise("malformed")
    t = t.withColumn("kind", kind)
    parts = F.split(body, ",", -1)
    reason = (
        F.when(F.col("kind") != "malformed", F.lit(None))
        .when(body == "", "empty")
        .when(F.size(parts) != FIELDS, "field_count")
        .when(~first.rlike(DATE_PATTERN) | first.try_cast("date").isNull(), "bad_date")
        .otherwise("bad_number")
    )
    t = t.withColumn("reason", reason)
    data = F.col("kind") == "data"
    t = t.withColumn("_f", F.when(data, parts))
    typed = {"dt": F.when(data, F.get(F.col("_f"), 0).try_cast("date"))}
    for i, name in enumerate(BAR_VALUES, start=1):
        typed[name] = F.when(data, F.get(F.col("_f"), i).try_cast(PRICE))
    return t.withColumns(typed).drop("_f")


def parse_quote_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed bars of every well-formed data line, repeats kept, headers dropped.

    With ``strict`` a malformed line fails the job at execution time, so a write
    built on this frame commits nothing; otherwise malformed lines are left
    out here and listed by ``quarantine_bad_quote_lines``.
    """
    c = classify_quote_lines(lines)
    if strict:
        guard = F.when(
            F.col("kind") == "malformed",
            F.raise_error(F.concat(F.lit("malformed quote line "), F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"), F.lit(" "), F.col("reason"))),
        )
        c = c.withColumn("_guard", guard)
        c = c.where(F.col("_guard").isNull() & (F.col("kind") == "data")).drop("_guard")
    else:
        c = c.where(F.col("kind") == "data")
    return c.select("ticker", "dt", *BAR_VALUES, "file_name", "line_no")


def quarantine_bad_quote_lines(lines: DataFrame) -> DataFrame:
    """Every malformed line with its reason; headers and good lines are not listed."""
    c = classify_quote_lines(lines)
    return c.where(F.col("kind") == "malformed").select("file_name", "line_no", "ticker", "line", "reason")


def winner_order() -> Column:
    """Preference among lines for one (ticker, dt): latest fetch, larger file, earlier line."""
    return F.struct(F.col("fetched_at"), F.col("file_name"), (-F.col("line_no")).alias("neg_line_no"))


def latest_quote_bars(lines: DataFrame, keep_order: bool = False) -> DataFrame:
    """One bar per (ticker, dt): the well-formed line of the latest download.

    Implemented as a max over (order, values) per key, which Spark evaluates as a
    partial aggregate on each map task and a final one after the shuffle, so
    repeated downloads of a hot ticker are reduced before they move.
    With ``keep_order`` the winner's fetched_at, file_name and line_no are kept,
    which a later merge needs to decide between downloads.
    """
    c = classify_quote_lines(lines).where(F.col("kind") == "data")
    fetch_id = F.coalesce(F.col("fetch_id"), fetch_id_of(F.col("fetch_hex")))
    best = c.groupBy("ticker", "dt").agg(
        F.max(F.struct(winner_order().alias("o"), *[F.col(v) for v in BAR_VALUES], fetch_id.alias("fetch_id"))).alias("w")
    )
    cols = [F.col("ticker"), F.col("dt")] + [F.col(f"w.{v}").alias(v) for v in BAR_VALUES] + [F.col("w.fetch_id").alias("fetch_id")]
    if keep_order:
        cols += [F.col("w.o.fetched_at").alias("fetched_at"), F.col("w.o.file_name").alias("file_name"), (-F.col("w.o.neg_line_no")).alias("line_no")]
    return best.select(*cols)


def landed_file_summary(lines: DataFrame) -> DataFrame:
    """One inventory row per landed file: times, line counts by kind, dates covered."""
    c = classify_quote_lines(lines)
    data = F.col("kind") == "data"
    return c.groupBy("file_name").agg(
        F.first("ticker").alias("ticker"),
        F.first("fetch_id").alias("fetch_id"),
        F.first("fetched_at").alias("fetched_at"),
        F.first("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("kind") == "header", 1)).alias("n_headers"),
        F.count(F.when(data, 1)).alias("n_data"),
        F.count(F.when(F.col("kind") == "malformed", 1)).alias("n_malformed"),
        F.count_distinct(F.when(data, F.col("body"))).alias("n_data_distinct"),
        F.min(F.when(data, F.col("dt"))).alias("first_dt"),
        F.max(F.when(data, F.col("dt"))).alias("last_dt"),
        F.max(F.col("line").endswith("\r")).alias("crlf"),
    )


def landed_files(lines: DataFrame) -> DataFrame:
    """Distinct (file_name, ticker, fetched_at, landed_at) of the landing."""
    t = tag_quote_lines(lines.select("file_name", "landed_at"))
    return t.groupBy("file_name").agg(
        F.first("ticker").alias("ticker"), F.first("fetched_at").alias("fetched_at"), F.min("landed_at").alias("landed_at")
    )


def late_landed_files(lines: DataFrame) -> DataFrame:
    """Files that landed after a newer download of the same ticker had landed.

    File b makes file a late when b was fetched strictly later and landed
    strictly earlier. No pairs are formed. A ticker's files are numbered in
    landing order and put into blocks of 1, 2, 4, ... numbers. All files that
    landed before a fill one block for each binary digit 1 of their count, so
    a looks into those blocks only, where a running count by fetch time
    says how many are newer. Each file makes one row per block size.
    """
    files = landed_files(lines).select("file_name", "ticker", "fetched_at", "landed_at").dropna()
    landing = Window.partitionBy("ticker").orderBy("landed_at")
    placed = files.select(
        "*",
        (F.row_number().over(landing) - 1).alias("place"),
        (F.rank().over(landing) - 1).alias("n_before"),
        F.count(F.lit(1)).over(Window.partitionBy("ticker")).alias("n_files"),
    ).withColumn("size", F.explode(F.sequence(F.lit(0), F.length(F.bin("n_files")) - 1)))
    members = placed.withColumn("block", F.expr("shiftright(place, size)")).withColumn("asks", F.lit(False))
    asking = (
        placed.withColumn("block", F.expr("shiftright(n_before, size)"))
        .where(F.col("block") % 2 == 1)
        .withColumn("block", F.col("block") - 1)
        .withColumn("asks", F.lit(True))
    )
    newest_first = Window.partitionBy("ticker", "size", "block").orderBy(F.desc("fetched_at"), F.desc("asks"))
    newer = F.count(F.when(~F.col("asks"), 1)).over(newest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = members.unionByName(asking).withColumn("newer", newer).where("asks AND newer > 0")
    late = counted.groupBy("file_name", "ticker", "fetched_at", "landed_at").agg(F.sum("newer").alias("n_newer_landed_before"))
    delay = F.floor((F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000)).cast("bigint")
    return late.select("*", delay.alias("delay_seconds"))


def adj_close_revisions(lines: DataFrame) -> DataFrame:
    """Days whose adjusted close differs between downloads, with the latest value."""
    c = classify_quote_lines(lines).where(F.col("kind") == "data")
    agg = c.groupBy("ticker", "dt").agg(
        F.count_distinct("file_name").alias("n_files"),
        F.count_distinct("adj_close").alias("n_values"),
        F.min("adj_close").alias("min_adj"),
        F.max("adj_close").alias("max_adj"),
        F.max(F.struct(winner_order().alias("o"), F.col("adj_close").alias("v"))).alias("w"),
    )
    return agg.where(F.col("n_values") >= 2).select(
        "ticker", "dt", "n_files", "n_values", "min_adj", "max_adj", F.col("w.v").alias("latest_adj")
    )


def bar_versions(lines: DataFrame) -> DataFrame:
    """Every version of each (ticker, dt) with the time it was current.

    Lines are taken by fetch time; each that changes any of the six numbers begins
    a version, which lasts until the next. The last versions are the bars of
    ``latest_quote_bars``.
    """
    values = F.struct(*BAR_VALUES)
    data = classify_quote_lines(lines).where(F.col("kind") == "data")
    fetched = data.groupBy("ticker", "dt", "fetched_at").agg(
        F.max(F.struct("file_name", (-F.col("line_no")).alias("earlier"), values.alias("v")))["v"].alias("v")
    )
    by_fetch = Window.partitionBy("ticker", "dt").orderBy("fetched_at")
    begun = fetched.withColumn("before", F.lag("v").over(by_fetch)).where("NOT v <=> before")
    return begun.select(
        "ticker", "dt", F.row_number().over(by_fetch).alias("version"), "v.*",
        F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(by_fetch).alias("valid_to"),
    )


def refetch_list(lines: DataFrame, listed: DataFrame) -> DataFrame:
    """Tickers to download again, of all landed files and of ``listed(ticker)``.

    A ticker is on the list if no well-formed line of it has landed, or if it has
    lost days: dates that only malformed lines begin with.
    """
    first = F.substring_index("body", ",", 1)
    tagged = classify_quote_lines(lines).select("ticker", "file_name", "kind", F.when((F.col("kind") != "header") & first.rlike(DATE_PATTERN), first.try_cast("date")).alias("day"))
    days = tagged.where("day IS NOT NULL").groupBy("ticker", "day").agg(F.max(F.col("kind") == "data").alias("good"))
    lost = F.when(~F.col("good"), F.col("day"))
    per_ticker = days.groupBy("ticker").agg(
        F.max(F.when(F.col("good"), F.col("day"))).alias("last_dt"), F.count(lost).alias("n_lost"), F.min(lost).alias("first_lost"), F.max(lost).alias("last_lost")
    )
    files = tagged.groupBy("ticker").agg(F.count_distinct("file_name").alias("n_files"))
    found = files.join(listed.select("ticker").distinct(), "ticker", "full_outer").join(per_ticker, "ticker", "left")
    return found.where("last_dt IS NULL OR n_lost > 0").select(
        "ticker", F.coalesce("n_files", F.lit(0)).alias("n_files"), "last_dt", F.coalesce("n_lost", F.lit(0)).alias("n_lost"), "first_lost", "last_lost"
    )
