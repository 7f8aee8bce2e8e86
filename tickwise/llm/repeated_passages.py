"""Removal of passages that occur more than once in a corpus, byte for byte.

A window of ``LEAST`` bytes is repeated if it starts at two places, in one text
or two. Texts are cut into segments by content: each window belongs to the
segment of its lowest-hashing ``GRAM``-byte piece, its anchor, so equal windows
always lie in segments with the same anchor. Segments whose anchor is unique, or
that are equal as a whole, are settled by counting. What remains is compared
with a suffix array over each batch of anchors: breadth-first backward extension
on its Burrows-Wheeler transform finds common prefixes by increasing length and
stops at the least length that counts. Eight bytes make one symbol, so that takes
25 steps for 200 bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import read_corpus, staged, with_row_keys

#: Bytes that must repeat to be removed, and of the anchor that equal windows share.
LEAST, GRAM = 200, 64
SYMBOL = 8

#: Text that one suffix array covers, and the most differing segments of one anchor it takes.
BATCH_BYTES, MOST_SEGMENTS = 1 << 20, 8192

SEGMENTS = "doc_id long, start int, stop int, anchor long, body long"
FACTOR, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xFF51AFD7ED558CCD)
PLACE_BITS = np.uint64(20)


def utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from each position on, built by doubling."""
    h, factor, n = data.astype(np.uint64) + np.uint64(1), int(FACTOR), 1
    while n < GRAM:
        h = h[:-n] * np.uint64(factor) + h[n:]
        factor, n = factor * factor % (1 << 64), 2 * n
    h ^= h >> np.uint64(32)
    h *= MIX
    return h ^ (h >> np.uint64(29))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, from running minima of blocks of that width."""
    n = len(values) - width + 1
    blocks = np.concatenate([values, np.full(-len(values) % width, ~np.uint64(0))]).reshape(-1, width)
    before = np.minimum.accumulate(blocks, 1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


def segments(data: bytes) -> list[np.ndarray]:
    """``start, stop, anchor, body`` of a text's segments: windows start from ``start`` to before ``stop``."""
    width = LEAST - GRAM + 1
    hashes = gram_hashes(np.frombuffer(data, np.uint8))
    found = []
    step = (1 << int(PLACE_BITS)) - width
    for at in range(0, len(hashes) - width + 1, step):
        h = hashes[at:at + step + width - 1]
        place = np.arange(len(h), dtype=np.uint64)
        lowest = sliding_minimum((h >> PLACE_BITS << PLACE_BITS) | place, width) & np.uint64((1 << int(PLACE_BITS)) - 1)
        start = np.flatnonzero(np.diff(lowest.astype(np.int64), prepend=-1))
        stop = np.append(start[1:], len(lowest))
        start, stop, anchor = at + start, at + stop, h[lowest[start].astype(np.int64)]
        body = np.array([xxhash.xxh3_64_intdigest(data[a:b + LEAST - 1]) for a, b in zip(start, stop)], np.uint64)
        found.append((start, stop, anchor.view(np.int64), body.view(np.int64)))
    return [np.concatenate(x) for x in zip(*found)]


def cut_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 256):  # bounds memory for long texts
            parts = []
            for doc_id, text in zip(batch["doc_id"][at:at + 256], batch["text"][at:at + 256]):
                if len(data := utf8(text)) >= LEAST:
                    start, stop, anchor, body = segments(data)
                    parts.append(pd.DataFrame({"doc_id": doc_id, "start": start.astype("int32"), "stop": stop.astype("int32"), "anchor": anchor, "body": body}))
            if parts:
                yield pd.concat(parts)


def suffix_array(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the joined ``parts`` in order of the symbols from there on.

    One byte follows each part, so that every suffix ends in a mark of its own.
    Also returns the rank of each position's symbol and the position whose symbol
    comes before it (or itself at the front of a part). Sorted by 32 symbols.
    """
    sizes = np.array([len(p) + 1 for p in parts])
    ends = np.repeat(np.cumsum(sizes), sizes)
    n = len(ends)
    place = np.arange(n)
    data = np.frombuffer(b"\0".join([*parts, bytes(SYMBOL)]), np.uint8).astype(np.uint64)
    symbol = np.zeros(n, np.uint64)
    for k in range(SYMBOL):
        symbol = symbol << np.uint64(8) | data[k:k + n]
    closing = place + SYMBOL >= ends
    rank = np.unique(symbol, return_inverse=True)[1] + n
    rank[closing] = place[closing]
    rank = first = np.unique(rank, return_inverse=True)[1]
    order = np.argsort(rank, kind="stable")
    reach = 1
    while reach * SYMBOL < LEAST:
        later = place + reach * SYMBOL
        key = rank * np.int64(n + 1) + np.where(later < ends, rank[np.minimum(later, n - 1)] + 1, 0)
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=-1) != 0) - 1
        reach *= 2
    front = place - SYMBOL < ends - np.repeat(sizes, sizes)
    return order, first, np.where(front, place, place - SYMBOL)


def repeated_starts(parts: list[bytes]) -> np.ndarray:
    """Positions in the joined ``parts`` from which ``LEAST`` bytes also start elsewhere; one byte follows each part."""
    order, first, previous = suffix_array(parts)
    n = len(order)
    front = previous[order] == order
    transform = np.where(front, -1, first[previous[order]])  # the symbol before each sorted suffix
    came_from = np.full(n, -1)
    extended = np.argsort(transform, kind="stable")[np.count_nonzero(front):]
    heads = first[order]
    has_row = np.zeros(n, bool)
    has_row[previous[order][~front]] = True
    came_from[np.flatnonzero(has_row[order])] = extended
    # rows that share their first symbol with the row above, until a longer prefix tells them apart
    alike = np.flatnonzero((heads[1:] == heads[:-1]) & (came_from[1:] >= 0) & (came_from[:-1] >= 0)) + 1
    for _ in range(LEAST // SYMBOL - 1):
        apart = np.ones(n, bool)
        apart[alike] = False
        group = np.cumsum(apart)
        alike = alike[group[came_from[alike]] == group[came_from[alike - 1]]]
    return np.union1d(order[alike], order[alike - 1])


def runs(starts: np.ndarray) -> list[tuple[int, int]]:
    """Sorted positions as ``(from, to)`` runs, the end exclusive."""
    cuts = np.flatnonzero(np.diff(starts) > 1) + 1
    return [(int(r[0]), int(r[-1]) + 1) for r in np.split(starts, cuts)] if len(starts) else []


def compare_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Find the repeated windows of segments that come sorted by anchor: rows ``(anchor, body, first, last)``."""

    def settle(rows: list[tuple[int, int, bytes]]) -> pd.DataFrame:
        offsets = np.cumsum([0, *(len(data) + 1 for *_, data in rows)])
        starts = repeated_starts([data for *_, data in rows])
        found = []
        for (anchor, body, _), low, high in zip(rows, offsets, offsets[1:]):
            own = starts[np.searchsorted(starts, low):np.searchsorted(starts, high)] - low
            found += [(anchor, body, a, b) for a, b in runs(own)]
        return pd.DataFrame(found, columns=["anchor", "body", "first", "last"], dtype="int64")

    rows, size, at = [], 0, None
    for batch in batches:
        for anchor, body, data in batch.itertuples(index=False):
            if anchor != at and size >= BATCH_BYTES:
                yield settle(rows)
                rows, size = [], 0
            at = anchor
            rows.append((anchor, body, data))
            size += len(data)
    if rows:
        yield settle(rows)


def window_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A 128-bit hash of every window of every segment: rows ``(window, anchor, body, first)``."""
    for batch in batches:
        for anchor, body, data in batch.itertuples(index=False):
            places = range(len(data) - LEAST + 1)
            yield pd.DataFrame({"window": [xxhash.xxh3_128_digest(data[k:k + LEAST]) for k in places], "anchor": anchor, "body": body, "first": places})


def fetch_segments(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """The bytes of segments ``wanted(doc_id, start, stop, anchor, body, crowded)``."""

    def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, own in zip(batch["text"], batch["own"]):
                data = utf8(text)
                rows += [(s["anchor"], s["body"], s["crowded"], data[s["start"]:s["stop"] + LEAST - 1]) for s in own]
            yield pd.DataFrame(rows, columns=["anchor", "body", "crowded", "data"])

    per_doc = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "body", "crowded", "start", "stop")).alias("own"))  # as long as the text
    return docs.join(per_doc, "doc_id").select("text", "own").mapInPandas(slices, "anchor long, body long, crowded boolean, data binary")


def remove_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut the bytes covered by repeated windows out of each text."""
    for batch in batches:
        rows = []
        for own_id, text, found in zip(batch["own_id"], batch["text"], batch["found"]):
            data, kept, removed, spans, end = utf8(text), [], 0, 0, 0
            merged: list[list[int]] = []
            for a, b in sorted((f["a"], f["b"]) for f in found) if found is not None else ():
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(b, merged[-1][1])
                else:
                    merged.append([a, b])
            for a, b in merged:
                kept.append(data[end:a])
                removed, spans, end = removed + b - a, spans + 1, b
            rest = b"".join([*kept, data[end:]])
            rows.append((own_id, len(data), removed, spans, hashlib.sha256(rest).hexdigest(), rest))
        yield pd.DataFrame(rows, columns=["own_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame, most_segments: int = MOST_SEGMENTS) -> DataFrame:
    """Remove every byte of ``docs(doc_id, text)`` that lies in a repeated window of ``LEAST`` bytes.

    All occurrences go, the first included; windows are judged on the input and
    never span two texts. An anchor with over ``most_segments`` different
    surroundings is compared by counting a hash of each window instead, so no
    task holds an unbounded group.

    Returns per row ``doc_id, n_bytes, n_removed, n_spans`` (removed runs),
    ``kept_sha256`` and ``kept``, the remaining bytes (which may start or end
    within a character). Null texts are empty. Rows without an id and rows that share
    one are told apart. Other columns are ignored; an empty table gives no rows.
    """
    keyed, _ = with_row_keys(docs.select("doc_id", "text"), unique=True)
    texts = keyed.select(F.col("doc_id").cast("string").alias("own_id"), F.col("row_key").alias("doc_id"), "text")
    cut = staged(texts.mapInPandas(cut_texts, SEGMENTS), "repeats_segments")
    shared = cut.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min("body") == F.max("body")).alias("same")).where("n > 1")
    repeated = staged(cut.join(shared.select("anchor", "same"), "anchor"), "repeats_shared")

    one = F.min(F.struct("doc_id", "start", "stop")).alias("one")
    differing = staged(repeated.where("NOT same").groupBy("anchor", "body").agg(F.count(F.lit(1)).alias("n"), one), "repeats_differing")
    crowds = differing.groupBy("anchor").agg((F.count(F.lit(1)) > most_segments).alias("crowded"))
    bodies = staged(fetch_segments(differing.join(crowds, "anchor").select("one.*", "anchor", "body", "crowded"), texts), "repeats_bodies")
    few = bodies.where("NOT crowded").select("anchor", "body", "data").repartition("anchor").sortWithinPartitions("anchor")
    compared = few.mapInPandas(compare_segments, "anchor long, body long, first long, last long")
    windows = bodies.where("crowded").select("anchor", "body", "data").mapInPandas(window_hashes, "window binary, anchor long, body long, first long")
    again = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    counted = windows.join(again, "window").select("anchor", "body", "first", (F.col("first") + 1).alias("last"))

    whole = repeated.where("same").select("doc_id", "start", "stop")
    copies = repeated.where("NOT same").join(differing.where("n > 1").select("anchor", "body"), ["anchor", "body"]).select("doc_id", "start", "stop")
    partly = differing.where("n = 1").select("anchor", "body", "one.doc_id", "one.start").join(compared.union(counted), ["anchor", "body"])
    partly = partly.select("doc_id", F.col("start") + F.col("first"), F.col("start") + F.col("last"))
    found = F.collect_list(F.struct(F.col("start").alias("a"), (F.col("stop") + LEAST - 1).alias("b"))).alias("found")
    covered = whole.union(copies).union(partly).groupBy("doc_id").agg(found)  # as long as the text
    result = "own_id string, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    cleaned = texts.join(covered, "doc_id", "left").select("own_id", "text", "found").mapInPandas(remove_runs, result)
    return cleaned.select(F.col("own_id").cast("long").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with what is left once passages of 200 repeated bytes are removed."""
    return remove_repeats(read_corpus(spark, tables_dir)).drop("kept")
