"""Quality rules whose cutoffs are certified to reject few good documents.

Each document gets a few signals (shares of symbols, repeated words and so on,
in percent; higher is worse). Labelled documents, which took no part in
designing the signals, are the holdout. For each stratum (language), an exact
binomial test says how many good documents the cutoffs of all signals together may
leave out before "more than the allowed share is rejected" can no longer be refuted.
The signals share out this number in a fixed way, each cutoff using up the documents
above it and the one it rests on. The share rejected jointly then follows the same
distribution as for a single cutoff (a tolerance region of equivalent blocks), so the
limit need not be divided among signals. The error level is divided among strata, so
the chance that any stratum exceeds its limit stays below ``error``.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import read_corpus, staged

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = re.compile("[A-Z]+")

COUNTS = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long, n_capitals long, n_shouts long"

#: Percent shares that are compared with cutoffs; higher is worse.
SIGNALS = {
    "symbol_pct": ("n_symbols", "word_chars"),
    "dup_line_pct": ("n_dup_lines", "n_lines"),
    "repeat_word_pct": ("n_repeat_words", "n_words"),
    "capital_pct": ("n_capitals", "word_chars"),
    "shout_pct": ("n_shouts", "word_chars"),
}


def repeated_words(words: list[bytes], span: int = 3) -> int:
    """Words covered by a run of ``span`` words that occurs at least twice, the first occurrence included."""
    runs = list(zip(*(words[k:] for k in range(span))))
    seen, again = set(), set()
    if len(set(runs)) == len(runs):
        return 0
    for run in runs:
        (again if run in seen else seen).add(run)
    covered, end = 0, 0
    for start, run in enumerate(runs):
        if run in again:
            covered += start + span - max(start, end)
            end = start + span
    return covered


def count_text(text: str | None) -> tuple[int, ...]:
    """The counts of ``COUNTS`` for one whole text; a null text counts as empty."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split on exactly the six ASCII spaces
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
        sum(map(len, CAPITALS.findall(text))),
        text.count("!"),
    )


def text_counts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([count_text(x) for x in texts], columns=[c.split()[0] for c in COUNTS.split(", ")])


def percent(part: Column, whole: Column) -> Column:
    """``part`` as a whole percentage of ``whole``, rounded up, at most 100."""
    return F.least(F.lit(100), F.ceil(100 * part / F.greatest(whole, F.lit(1)))).cast("int")


def binomial_tail(rejected: int, n: int, limit: float) -> float:
    """P(at most ``rejected`` of ``n`` good documents are rejected) if the true share were ``limit``."""
    if rejected >= n * limit:
        return 1.0
    at = math.lgamma(n + 1) - math.lgamma(rejected + 1) - math.lgamma(n - rejected + 1)
    at += rejected * math.log(limit) + (n - rejected) * math.log1p(-limit)
    i = np.arange(rejected, 0, -1, dtype=float)[: 1000 + int(40 * math.sqrt(n * limit))]  # later terms vanish
    steps = np.cumsum(np.log(i) - np.log(n - i + 1) + math.log1p(-limit) - math.log(limit))
    return min(1.0, math.exp(at) * (1 + float(np.exp(steps).sum())))


def certified_cutoff(good: list[int], bad: list[int], limit: float, error: float, part: int = 0, parts: int = 1) -> int | None:
    """The cutoff to use for one signal in one stratum, or None if none is certified.

    ``good`` and ``bad`` hold the number of labelled documents at each percent
    0..100. Documents above the cutoff are rejected. Of the certified cutoffs,
    the most lenient that still rejects as many bad documents as the strictest.
    The signal is number ``part`` of ``parts`` that keep to ``limit`` together.
    """
    n, best, most = sum(good), None, 0
    blocks = bisect_right(range(n), error, key=lambda rejected: binomial_tail(rejected, n, limit))
    own = blocks // parts + (part < blocks % parts)
    for cutoff in range(99, -1, -1):
        if sum(good[cutoff + 1:]) >= own:
            break
        if (caught := sum(bad[cutoff + 1:])) > most:
            best, most = cutoff, caught
    return best


def certify_cutoffs(labelled: DataFrame, limit: float = 0.02, error: float = 0.05) -> DataFrame:
    """Cutoffs per stratum from ``labelled(stratum, good, <signals>)``: one row per stratum, a column per signal.

    At most ``limit`` of the good documents of a stratum may be rejected by
    all signals together, with probability ``1 - error`` over all strata.
    A signal without a certified cutoff is null and rejects nothing. With few
    labels, the signals that come first in ``SIGNALS`` get a cutoff first.
    """
    each = F.explode(F.array(*[F.struct(F.lit(k).alias("signal"), F.col(s).alias("pct")) for k, s in enumerate(SIGNALS)]))
    counts = labelled.select("stratum", "good", each.alias("x")).groupBy("stratum", "x.signal", "x.pct").agg(
        F.count_if("good").alias("n_good"), F.count_if(~F.col("good")).alias("n_bad")
    )
    least = math.log(error) / math.log1p(-limit)  # with fewer good labels, nothing can be certified
    tests = max(1, labelled.groupBy("stratum").agg(F.count_if("good").alias("n")).where(F.col("n") >= least).count())

    @F.pandas_udf("int")
    def cutoff(cells: pd.Series, signal: pd.Series) -> pd.Series:
        found = []
        for own, part in zip(cells, signal):
            good, bad = [0] * 101, [0] * 101
            for c in own:
                good[c["pct"]], bad[c["pct"]] = c["n_good"], c["n_bad"]
            found.append(certified_cutoff(good, bad, limit, error / tests, part, len(SIGNALS)))
        return pd.Series(found, dtype="Int32")

    # at most 101 cells for a stratum and signal
    cells = counts.groupBy("stratum", "signal").agg(F.collect_list(F.struct("pct", "n_good", "n_bad")).alias("cells"))
    chosen = cells.select("stratum", "signal", cutoff("cells", "signal").alias("cutoff"))
    return chosen.groupBy("stratum").agg(*[F.max(F.when(F.col("signal") == k, F.col("cutoff"))).alias(f"max_{s}") for k, s in enumerate(SIGNALS)])


def judge_quality(docs: DataFrame, labels: DataFrame, limit: float = 0.02, error: float = 0.05) -> DataFrame:
    """Judge every document of ``docs(doc_id, text, lang)`` with cutoffs certified on ``labels(doc_id, quality)``.

    Returns ``doc_id``, the counts of ``COUNTS``, the signals, ``base_failed``
    (under 50 words, or over half of them in repeated three-word runs), the
    ``reasons`` for a rejection by a cutoff and ``kept``. Null texts count as
    empty and fail. A null language is a stratum of its own; strata with too
    few labels reject by the base rules alone. Rows repeating an id are each
    judged. Labels with a null quality are ignored, other columns too.
    """
    counted = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), F.pandas_udf(text_counts, COUNTS)("text").alias("n"))
    signals = [percent(F.col(a), F.col(b)).alias(s) for s, (a, b) in SIGNALS.items()]
    judged = staged(counted.select("doc_id", "stratum", "n.*").select("*", *signals), "quality")
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    cutoffs = staged(certify_cutoffs(judged.join(known, "doc_id"), limit, error), "quality_cutoffs")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    reasons = F.array_compact(F.array(*[F.when(F.col(s) > F.col(f"max_{s}"), F.lit(s)) for s in SIGNALS]))
    return (
        judged.join(cutoffs, "stratum", "left")
        .withColumn("base_failed", failed)
        .withColumn("reasons", reasons)
        .withColumn("kept", ~F.col("base_failed") & (F.size("reasons") == 0))
        .drop("stratum", *cutoffs.columns)
    )


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its word, symbol and repetition counts and whether it is kept."""
    found = judge_quality(read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, "reasons", *SIGNALS)
