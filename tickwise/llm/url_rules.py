"""Allow and block rules for web addresses, applied by a sort-merge range join.

Writing a host backwards (``www.example.com`` as ``com.example.www.``) turns "this host
and all its subdomains" into one interval of sorted keys. Addresses and rules
are dealt to ranges of that order and sorted together; one pass over each range
keeps a stack of the rules whose intervals enclose the current address.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import LOWER, UPPER, read_corpus

#: (host, path, verdict): what the report applies.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

#: Host keys sampled per range to place the range bounds; affects balance only, never results.
KEYS_PER_RANGE = 200

#: Ids pass the sweep as text: rule rows have none, and a column of whole numbers with gaps would be rounded.
VERDICTS = "page_id string, host string, path string, rule string, verdict string"

#: What the report returns, as a DuckDB statement over the ``pages`` table.
SITE_VERDICTS_SQL = r"""
WITH rules(rule_host, rule_path, verdict) AS (
  VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
         ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), split AS (
  SELECT page_id,
         CASE WHEN contains(url, '://') THEN url[strpos(url, '://') + 3:] ELSE '' END AS rest
  FROM pages
), parts AS (
  SELECT page_id,
         translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
  FROM split
)
SELECT page_id, host, path,
       max_by(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
       coalesce(max_by(verdict, length(rule_host || rule_path)), 'allow') AS verdict
FROM parts LEFT JOIN rules
  ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
GROUP BY page_id, host, path
"""


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if it is null or has no ``://``."""
    at = F.locate("://", url)
    rest = F.coalesce(F.when(at > 0, F.substr(url, at + 3)), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """The host's labels from the top domain down, each closed with a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def range_bounds(keys: DataFrame, ranges: int) -> np.ndarray:
    """At most ``ranges - 1`` keys that divide the sorted ``keys`` evenly; a hot key may repeat."""
    total = keys.count()
    share = min(1.0, ranges * KEYS_PER_RANGE / max(total, 1))
    drawn = np.sort(np.array([r["key"] for r in keys.sample(share, seed=11).limit(4 * ranges * KEYS_PER_RANGE).collect()], dtype=object))
    return drawn[np.arange(1, ranges) * len(drawn) // ranges] if len(drawn) else drawn


def best_rule(stack: list[tuple[str, list]], path: str) -> tuple[str | None, str | None]:
    """The longest rule on the stack whose path starts ``path``; of rules written alike, block wins."""
    fits = [(len(rule), verdict == "block", rule, verdict) for _, rules in stack for start, rule, verdict in rules if path.startswith(start)]
    return max(fits)[2:] if fits else (None, None)


def sweep(default: str):
    """Judge the sorted rows of a task: rules open before the addresses they enclose."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stack: list[tuple[str, list]] = []  # nested host keys, each with its rules (path, rule, verdict)
        at = None
        for rows in batches:
            out = []
            for place, key, page_id, host, path, rule, verdict in rows.itertuples(index=False):
                if place != at:
                    at, stack = place, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if rule is not None:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, []))
                    stack[-1][1].append((path, rule, verdict))
                else:
                    found, says = best_rule(stack, path)
                    out.append((page_id, host, path, found, says or default))
            yield pd.DataFrame(out, columns=["page_id", "host", "path", "rule", "verdict"])

    return run


def judge_addresses(pages: DataFrame, rules: DataFrame, default: str = "allow", ranges: int | None = None) -> DataFrame:
    """Judge the address of every row of ``pages(page_id, url)`` by ``rules(host, path, verdict)``.

    A rule fits its host and all subdomains if the address's path starts with
    the rule's path. The longest fitting rule wins; without one, ``default``.
    A host that holds much of the table is spread over several ranges, and a
    rule is copied to each range that its interval touches.

    Returns ``page_id, host, path, rule, verdict`` for each row. Addresses that
    are null or have no ``://`` have an empty host and path and fit no rule.
    Repeated rows are each judged; rules with a null part are ignored, as are
    other columns; an empty table gives no rows.
    """
    ranges = ranges or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    host, path = address_parts(F.col("url"))
    urls = pages.select(F.col("page_id").cast("string").alias("page_id"), host.alias("host"), path.alias("path")).withColumn("key", host_key(F.col("host")))
    bounds = range_bounds(urls.select("key"), ranges)

    @F.pandas_udf("first int, last int")
    def touched(start: pd.Series, end: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({
            "first": np.searchsorted(bounds, start.to_numpy(object), "left").astype("int32"),
            "last": np.searchsorted(bounds, end.to_numpy(object), "right").astype("int32"),
        })

    none = F.lit(None).cast("string")
    spread = F.pmod(F.xxhash64("page_id", "path"), F.col("at.last") - F.col("at.first") + 1)
    addresses = urls.withColumn("at", touched("key", "key")).select(
        (F.col("at.first") + spread).cast("int").alias("place"), "key", "page_id", "host", "path", none.alias("rule"), none.alias("verdict")
    )
    opened = rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL").distinct().withColumn("key", host_key(F.col("host")))
    past = F.concat(F.expr("substr(key, 1, length(key) - 1)"), F.lit("/"))  # the first key after all subdomains
    intervals = opened.withColumn("at", touched("key", past)).select(
        F.explode(F.sequence("at.first", "at.last")).alias("place"), "key", none.alias("page_id"), "host", "path",
        F.concat("host", "path").alias("rule"), "verdict",
    )
    merged = addresses.unionByName(intervals).repartition(ranges, "place")
    judged = merged.sortWithinPartitions("place", "key", F.col("rule").isNull()).mapInPandas(sweep(default), VERDICTS)
    return judged.withColumn("page_id", F.col("page_id").cast("long"))


def site_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with the site rule that decides about its address."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_addresses(read_corpus(spark, tables_dir, "pages"), rules)
