"""Periodic stretches of words ("no no no no"), found and collapsed to one period.

Every maximal repetition repeats a Lyndon word, the smallest rotation of its
period, under one of two orders of the alphabet. The longest Lyndon word at each
position is therefore a candidate for a period, and it is extended to both sides
by common extensions of two positions: constant-time lookups in a suffix tree of
the text and one of its reversal.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import WORD

#: A run has at least this many words and periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4

#: In such a run, every stretch of this many words occurs again one period before or after.
ECHO = 5

#: Words that are searched together; a longer text or stretch is searched alone.
POOL = 100_000

FOUND = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class SuffixTree:
    """Suffix tree of ``text``, a list of numbers from 0 whose last one occurs nowhere else, built by Ukkonen's method."""

    def __init__(self, text: list[int]):
        self.size, self.width = len(text), max(text) + 1
        size, width = self.size, self.width
        begin, end, link, leaves = [0], [0], [0], []
        child: dict[int, int] = {}  # node * width + first symbol of the edge -> node
        node = edge = length = waiting = 0
        for at, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = at
                key = node * width + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(begin)
                    new = node
                else:
                    head = begin[below]
                    span = min(end[below], at + 1) - head
                    if length >= span:
                        node, edge, length = below, edge + span, length - span
                        continue
                    if text[head + length] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    new = len(begin)
                    begin.append(head)
                    end.append(head + length)
                    link.append(0)
                    child[key] = new
                    begin[below] = head + length
                    child[new * width + text[head + length]] = below
                    child[new * width + symbol] = len(begin)
                leaves.append(len(begin))
                begin.append(at)
                end.append(size)
                link.append(0)
                if unlinked:
                    link[unlinked] = new
                unlinked = new if below is not None else 0
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - waiting + 1
        keys = np.fromiter(child, np.int64, len(child))
        self.child = np.fromiter(child.values(), np.int64, len(child))
        self.parent, self.symbol = np.divmod(keys, width)
        self.span = np.subtract(end, begin)
        self.leaves = np.array(leaves)

    def tour(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Visit the tree with edges sorted by ``order`` of their first symbols.

        Returns the place of every suffix, and for neighbouring places the number
        of symbols that their suffixes share: the depth where the tour turns.
        """
        nodes = len(self.span)
        by = np.lexsort((-order[self.symbol], self.parent))
        below = self.child[by].tolist()
        first = np.searchsorted(self.parent[by], np.arange(nodes + 1)).tolist()
        above, span = np.zeros(nodes, np.int64), self.span.tolist()
        above[self.child] = self.parent
        above, depth = above.tolist(), [0] * nodes
        visited, stack = [], below[first[0]:first[1]]
        while stack:
            node = stack.pop()
            visited.append(node)
            depth[node] = depth[above[node]] + span[node]
            if first[node] < first[node + 1]:
                stack += below[first[node]:first[node + 1]]
        visited = np.array(visited)
        suffix = np.full(nodes, -1)
        suffix[self.leaves] = np.arange(self.size)
        turns = np.flatnonzero(suffix[visited] >= 0)
        places = np.empty(self.size, np.int64)
        places[suffix[visited[turns]]] = np.arange(self.size)
        return places, np.array(depth)[np.array(above)[visited[turns[:-1] + 1]]]


class CommonExtensions:
    """How far the suffixes at two positions agree: the lowest turn of the tour between them, from a table of powers of two."""

    def __init__(self, places: np.ndarray, shared: np.ndarray):
        self.places, self.table = places, [shared.astype(np.int32)]
        while 2 << len(self.table) - 1 <= len(shared):
            last, half = self.table[-1], 1 << len(self.table) - 1
            self.table.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = np.minimum(self.places[a], self.places[b]), np.maximum(self.places[a], self.places[b])
        level = np.frexp(b - a)[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.table[k][a[at]], self.table[k][b[at] - (1 << k)])
        return out


def lyndon_lengths(places: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word from each position: the way to the next smaller suffix."""
    place, ends, stack = places.tolist(), [len(places)] * len(places), []
    for k, p in enumerate(place):
        while stack and place[stack[-1]] > p:
            ends[stack.pop()] = k
        stack.append(k)
    return np.array(ends) - np.arange(len(places))


def pool_runs(stretches: list[np.ndarray]) -> np.ndarray:
    """Rows ``stretch, start, length, period`` of all runs in some stretches of word numbers."""
    ends = np.cumsum([len(s) + 1 for s in stretches]) - 1
    words, joined = np.unique(np.concatenate([np.append(s, -1) for s in stretches]), return_inverse=True)
    joined += len(stretches) - 1
    joined[ends] = np.arange(len(stretches))  # a closing symbol of its own for each stretch, below all words
    tree = SuffixTree(joined.tolist())
    rising = np.arange(tree.width)
    falling = np.where(rising < len(stretches), rising, len(stretches) + tree.width - rising)
    extend = CommonExtensions(*tree.tour(rising))
    found = []
    for places in (extend.places, tree.tour(falling)[0]):
        period = lyndon_lengths(places)
        start = np.flatnonzero(joined[np.minimum(np.arange(tree.size) + period, tree.size - 1)] >= len(stretches))
        after = extend(start, start + period[start])
        enough = after >= (LEAST_PERIODS - 2) * period[start]  # true for the first root of every run
        found.append(np.stack([start[enough], period[start][enough], after[enough]]))
    start, period, after = np.concatenate(found, axis=1)
    if not len(start):
        return np.empty((0, 4), np.int64)
    back = np.append(joined[-2::-1], joined[-1])  # reversed but for the closing symbol
    extend = CommonExtensions(*SuffixTree(back.tolist()).tour(rising))
    before = extend(tree.size - 1 - start, tree.size - 1 - start - period)
    runs = np.stack([start - before, period + before + after, period], axis=1)
    runs = np.unique(runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)], axis=0)
    stretch = np.searchsorted(ends, runs[:, 0])
    runs[:, 0] -= np.where(stretch > 0, ends[stretch - 1] + 1, 0)
    return np.column_stack([stretch, runs])


def echoing_stretches(words: np.ndarray, text: np.ndarray) -> list[tuple[int, int]]:
    """Bounds of the stretches of ``words`` that can hold runs; ``text`` numbers the text of each word.

    Short stretches that never recur within a quarter of their surroundings are left
    out, as no run can contain them. Equal hashes of different words only add stretches.
    """
    windows = len(words) - ECHO + 1
    if windows < 2:
        return []
    hashed = text[:windows].astype(np.uint64)
    for k in range(ECHO):
        hashed = (hashed ^ words[k:windows + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(29)
    order = np.argsort(hashed, kind="stable")
    gap = np.where(hashed[order[1:]] == hashed[order[:-1]], np.diff(order), len(words))
    nearest = np.empty(windows, np.int64)
    nearest[order] = np.minimum(np.append(gap, len(words)), np.append(len(words), gap))
    nearest[text[:windows] != text[ECHO - 1:]] = len(words)
    room = np.full(windows, len(words))
    while True:
        at = np.flatnonzero(nearest * LEAST_PERIODS <= room)
        edges = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + ECHO, minlength=len(words) + 1)
        inside = np.cumsum(edges)[:-1] > 0
        opens = np.flatnonzero(inside & np.append(True, ~inside[:-1] | (text[1:] != text[:-1])))
        closes = np.flatnonzero(inside & np.append(~inside[1:] | (text[1:] != text[:-1]), True)) + 1
        stretch = np.searchsorted(opens, at, "right") - 1
        if (nearest[at] * LEAST_PERIODS <= (closes - opens)[stretch]).all():
            return [(a, b) for a, b in zip(opens.tolist(), closes.tolist()) if b - a >= LEAST_WORDS]
        room = np.full(windows, -1)
        room[at] = (closes - opens)[stretch]


def runs_of_texts(texts: list[np.ndarray]) -> list[np.ndarray]:
    """``start, length, period`` of the runs of each text, given as numbers that stand for its words."""
    words, text = np.concatenate(texts), np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    firsts = np.cumsum([0, *(len(t) for t in texts)])
    found, pool = [np.empty((0, 4), np.int64)], []
    bounds = echoing_stretches(words, text)
    for k, (a, b) in enumerate(bounds):
        pool.append((a, b))
        if k + 1 == len(bounds) or sum(y - x for x, y in pool) + bounds[k + 1][1] - bounds[k + 1][0] > POOL:
            runs = pool_runs([words[x:y] for x, y in pool])
            opened = np.array([x for x, _ in pool])[runs[:, 0]]
            owner = text[opened]
            found.append(np.column_stack([owner, runs[:, 1] + opened - firsts[owner], runs[:, 2:]]))
            pool = []
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]
    return np.split(rows[:, 1:], np.searchsorted(rows[:, 0], np.arange(1, len(texts))))


def collapse(words: list[str], runs: np.ndarray) -> str:
    """The text without what any run holds beyond its first period."""
    if len(runs):
        start, length, period = runs.T
        edges = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
        words = [w for w, gone in zip(words, np.cumsum(edges).tolist()) if not gone]
    return " ".join(words)


def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    split = re.compile(WORD).findall

    def judged(ids: list, texts: list[list[str]]) -> pd.DataFrame:
        numbers: dict[str, int] = {}
        runs = runs_of_texts([np.array([numbers.setdefault(w, len(numbers)) for w in t], np.int64) for t in texts])
        return pd.DataFrame({
            "row": ids, "n_words": list(map(len, texts)),
            "runs": [[dict(zip(("start", "length", "period"), r)) for r in rows.tolist()] for rows in runs],
            "collapsed": list(map(collapse, texts, runs)),
        })

    for batch in batches:
        ids, texts, size = [], [], 0
        for row, text in zip(batch["row"], batch["text"]):
            ids.append(row)
            texts.append(split(text or ""))
            size += len(texts[-1])
            if size >= POOL:
                yield judged(ids, texts)
                ids, texts, size = [], [], 0
        if ids:
            yield judged(ids, texts)


def find_runs(docs: DataFrame) -> DataFrame:
    """Find the repetition runs in the words of every text of ``docs(doc_id, text)``.

    A run is a stretch of at least 6 words and 4 periods that keeps its smallest
    period and cannot be extended. Returns per row ``doc_id``, ``n_words``, ``runs``
    (``start, length, period`` in words from 0, by start, then period) and ``collapsed``:
    the words joined by one space, less those that a run holds after its first period.

    Null texts count as empty and have no runs. Repeated rows are each searched;
    other columns are ignored; an empty table gives no rows. A task needs about 900
    bytes for each word of the longest repetitive stretch.
    """
    return docs.select(F.col("doc_id").cast("string").alias("row"), "text").mapInPandas(scan, FOUND.replace("doc_id long", "row string")).select(
        F.col("row").cast("long").alias("doc_id"), "n_words", "runs", "collapsed"
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs of every text, the one with most periods, and digests of all runs and of the collapsed text."""
    found = find_runs(docs)
    longer = "r.length * best.period > best.length * r.period"
    most = F.expr(f"reduce(runs, runs[0], (best, r) -> if({longer}, r, best))")
    lines = F.array_join(F.expr("transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n'))"), "")
    return found.withColumn("best", F.when(F.size("runs") > 0, most)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
