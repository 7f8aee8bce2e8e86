"""Best-fit packing of tokenised documents into fixed-length training sequences.

The packing is planned over the histogram of piece lengths, which has at most
one row per token of a sequence, so the plan costs the same for any corpus.
Each piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import re
import zlib
from base64 import b64decode
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from tickwise.llm.common import number_within, read_corpus, staged

#: How byte-level BPE vocabularies of this kind split a text; no token crosses a split.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: White space of this length exhausts the fast encoder's pattern search; such texts take the tokenizer's own way.
LONG_SPACE = 100_000
LONG_SPACES = re.compile(rf"\s{{{LONG_SPACE}}}")

PIECES = "array<struct<piece: int, start: long, length: long, ids_crc32: long>>"


class Vocabulary(NamedTuple):
    """A byte-level BPE vocabulary: the tokenizer's JSON text, and the same tokens as base64 ranks."""

    tokenizer: str
    ranks: str


class Encoder:
    """Encodes texts as the tokenizer does, by its ranks unless a special token or very long white space is in the text."""

    def __init__(self, vocabulary: Vocabulary):
        self.tokenizer = Tokenizer.from_str(vocabulary.tokenizer)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        ranks = {b64decode(token): int(rank) for token, rank in map(str.split, vocabulary.ranks.splitlines())}
        self.plain = Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if any(s in text for s in self.special) or len(text) >= LONG_SPACE and LONG_SPACES.search(text):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.plain.encode_ordinary(text)


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of the pieces of a document of ``n`` tokens; only the first may be short."""
    first = n % capacity or min(n, capacity)
    return [(0, first), *((at, capacity) for at in range(first, n, capacity))]


def token_pieces(docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int) -> DataFrame:
    """Tokenise each text, close it with ``end_id`` and cut it into pieces of at most ``capacity`` tokens."""

    @F.pandas_udf(PIECES)
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = Encoder(vocabulary)
        for texts in batches:
            rows = []
            for text in texts:
                ids = np.array([*encoder.encode(text or ""), end_id], "<u4")
                rows.append([
                    {"piece": k, "start": at, "length": n, "ids_crc32": zlib.crc32(ids[at:at + n].tobytes())}
                    for k, (at, n) in enumerate(cut(len(ids), capacity))
                ])
            yield pd.Series(rows, dtype=object)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.explode(pieces("text")).alias("p")).select("doc_id", "p.*")


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts of pieces instead of pieces.

    Rows ``(length, rank, until, per_sequence, sequence, offset)``: the pieces of
    ``length`` ranked from ``rank`` to before ``until`` go to the sequences from
    ``sequence`` on, ``per_sequence`` after one another into each from ``offset``.
    """
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> runs of sequences (first, count)
    free: list[int] = []
    plan, used = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(free, length)
            if at < len(free):
                room = free[at]
                first, count = open_runs[room].pop()
                if not open_runs[room]:
                    free.pop(at)
            else:
                room, first, count = capacity, used, -(-left // (capacity // length))
                used += count
            each = min(room // length, left)
            full = min(count, left // each)
            plan.append((length, rank, rank + full * each, each, first, capacity - room))
            for gap, run in ((room - each * length, (first, full)), (room, (first + full, count - full))):
                if gap and run[1]:
                    if not open_runs[gap]:
                        insort(free, gap)
                    open_runs[gap].append(run)
            rank, left = rank + full * each, left - full * each
    return plan


def pack_documents(docs: DataFrame, vocabulary: Vocabulary, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all of ``docs(doc_id, text)`` into few sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``. Null and empty texts are a single end token. Repeated rows are
    packed each. Other columns are ignored; an empty table gives no rows.
    """
    pieces = staged(token_pieces(docs, vocabulary, capacity, end_id), "packing")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    plan = docs.sparkSession.createDataFrame(
        plan_packing(counts, capacity), "length long, rank long, until long, per_sequence long, first long, shift long"
    )
    ranked = number_within(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "place").alias("p")
    inside = (F.col("p.length") == F.col("q.length")) & (F.col("place") >= F.col("rank")) & (F.col("place") < F.col("until"))
    step = F.col("place") - F.col("rank")
    return ranked.join(F.broadcast(plan).alias("q"), inside).select(  # the plan has a few rows per length
        "doc_id", "piece", "start", "p.length", "ids_crc32",
        (F.col("first") + F.floor(step / F.col("per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("shift") + step % F.col("per_sequence") * F.col("p.length")).cast("long").alias("offset"),
    )


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k") -> Vocabulary:
    """The vocabulary ``name`` of ``folder``, by default the folder that TOKENIZER_DIR names."""
    path = Path(folder or os.environ["TOKENIZER_DIR"], name)
    return Vocabulary(path.with_suffix(".json").read_text("utf-8"), path.with_suffix(".tiktoken").read_text("ascii"))


def packing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in sequences of 2048 tokens."""
    return pack_documents(read_corpus(spark, tables_dir), read_vocabulary())
