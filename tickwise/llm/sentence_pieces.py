"""Encoding texts as SentencePiece BPE token ids and decoding them again.

Merging by score has one valid result for every beginning of a text, and a row
of tokens is that result exactly when merging any two neighbours afresh gives
the same two tokens. So a text is encoded from left to right: an Aho-Corasick
pass finds the longest token at every position, the first one that is
compatible with its neighbour is taken, and a position from which no token leads
on is marked as failed and never tried again.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tickwise.llm.common import read_corpus

#: Stands for a space inside tokens.
SPACE = "▁"

#: Ways to take a text apart, finest first: Latin letters from other characters, before spaces, not at all. Merges never
#: cross a cut that no token of the model holds, so the stretches between such cuts are encoded one by one.
CUTS = [re.compile(p, re.S) for p in (f"{SPACE}*[A-Za-zÀ-ɏ]+|{SPACE}*[^A-Za-zÀ-ɏ{SPACE}]+|{SPACE}+", f"{SPACE}*[^{SPACE}]+|{SPACE}+", ".+")]

#: Number of the token before the first.
START = -1

#: Cost of joining two parts that form no token.
NEVER = float("inf")

#: Stretches remembered with their ids by a task, and the longest that are.
REMEMBERED, LONGEST_REMEMBERED = 400_000, 64


class PieceModel(NamedTuple):
    """What encoding and decoding need of a model: text tokens with scores, tokens for single bytes, and the others."""

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    surfaces: dict[int, str]
    end_id: int


def read_piece_model(path: str | None = None) -> PieceModel:
    """Read a model file, by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.

    Models must merge by score, fall back to bytes, put a space before each text
    and change nothing else in it; others raise ``ValueError``.
    """
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes())
    rules, kinds = proto.normalizer_spec, proto.SentencePiece
    plain = rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces and not rules.precompiled_charsmap
    if proto.trainer_spec.model_type != proto.trainer_spec.BPE or not proto.trainer_spec.byte_fallback or not plain:
        raise ValueError("only BPE models with byte fallback and plain spaces are supported")
    ids = {p.piece: k for k, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
    if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces):
        raise ValueError("models with symbols of their own or unused tokens are not supported")
    at = {p.piece: k for k, p in enumerate(proto.pieces)}
    surfaces = {k: proto.trainer_spec.unk_surface if p.type == kinds.UNKNOWN else "" for k, p in enumerate(proto.pieces) if p.type in (kinds.UNKNOWN, kinds.CONTROL)}
    return PieceModel({p: proto.pieces[k].score for p, k in ids.items()}, ids, [at[f"<0x{b:02X}>"] for b in range(256)], surfaces, proto.trainer_spec.eos_id)


class PieceCodec:
    """Encodes and decodes single texts by a ``PieceModel``."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.stretches = next(c for c in CUTS if all(c.fullmatch(t) and len(c.findall(t)) == 1 for t in model.ids)).findall
        self.letters = set("".join(model.ids))
        self.tokens = sorted(model.ids.keys() | self.letters)  # a letter without a token of its own still takes part in merges
        self.number = {t: k for k, t in enumerate(self.tokens)}
        self.shorter = [next((self.number[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.number), None) for t in self.tokens]
        self.costs = {t: -score for t, score in model.scores.items()}
        self.sizes = [len(t) for t in self.tokens]
        self.reach = max(self.sizes, default=0)
        self.own_ids = [(model.ids[t],) if t in model.ids else self.bytes_of(t) for t in self.tokens]
        self.matcher = ahocorasick.Automaton()
        for t, k in self.number.items():
            self.matcher.add_word(t, k)
        self.matcher.make_automaton()
        self.compatible = lru_cache(1 << 19)(self.stay_apart)
        self.remembered: dict[str, tuple[int, ...]] = {}
        self.byte_of = {k: b for b, k in enumerate(model.byte_ids)}
        self.surface = model.surfaces | {k: t.replace(SPACE, " ") for t, k in model.ids.items()}

    def bytes_of(self, text: str) -> tuple[int, ...]:
        return tuple(self.model.byte_ids[b] for b in text.encode())

    def merge(self, text: str) -> list[str]:
        """Merge a short text from its characters up: always the best-scored pair, of equal ones the leftmost."""
        parts, cost = list(text), self.costs.get
        joins = [cost(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while joins and (best := min(joins)) < NEVER:
            k = joins.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del joins[k]
            if k:
                joins[k - 1] = cost(parts[k - 1] + parts[k], NEVER)
            if k < len(joins):
                joins[k] = cost(parts[k] + parts[k + 1], NEVER)
        return parts

    def stay_apart(self, a: int, b: int) -> bool:
        """Whether token ``b`` may follow token ``a``: merging both texts afresh gives the two again."""
        pair = [self.tokens[b]] if a == START else [self.tokens[a], self.tokens[b]]
        return self.merge("".join(pair)) == pair

    def backtrack(self, text: str) -> tuple[int, ...]:
        """Ids of a text made of letters of the vocabulary."""
        size, sizes, reach, longest = len(text), self.sizes, self.reach, self.matcher.iter_long
        passable = bytearray(b"\1") * (size + 1)
        taken = [START]
        at, token = 0, None
        while at < size:
            if token is None:
                token = next(longest(text[at:at + reach]))[1]  # every letter is a token, so one starts here
            end = at + sizes[token]
            if passable[end] and self.compatible(taken[-1], token):
                taken.append(token)
                at, token = end, None
            elif self.shorter[token] is not None:
                token = self.shorter[token]
            else:
                passable[at] = 0
                token = taken.pop()
                at -= sizes[token]
        return tuple(chain.from_iterable(map(self.own_ids.__getitem__, taken[1:])))

    def stretch_ids(self, stretch: str) -> tuple[int, ...]:
        """Ids of a stretch; letters that no token has become bytes and keep their neighbours apart."""
        if self.letters.issuperset(stretch):
            ids = self.backtrack(stretch)
        else:
            parts = re.split("([" + re.escape("".join(set(stretch) - self.letters)) + "]+)", stretch)
            ids = tuple(k for n, part in enumerate(parts) if part for k in (self.bytes_of(part) if n % 2 else self.backtrack(part)))
        if len(stretch) <= LONGEST_REMEMBERED:
            if len(self.remembered) >= REMEMBERED:
                self.remembered.clear()
            self.remembered[stretch] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """Token ids of a text, without an end id."""
        known, ids = self.remembered, []
        for stretch in self.stretches(SPACE + text.replace(" ", SPACE)) if text else ():
            ids += known.get(stretch) or self.stretch_ids(stretch)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``: bytes that form no character become U+FFFD each, the space put before the text goes."""
        parts, surface = [], self.surface
        waiting = bytearray()
        opened = False  # whether the leading space is gone or can no longer come
        for k in ids:
            piece = surface.get(k)
            if piece is None:
                waiting.append(self.byte_of[k])
                continue
            if waiting:
                parts.append(characters(waiting))
                waiting, opened = bytearray(), True
            if not opened and piece:
                opened = True
                piece = piece.removeprefix(" ") if k not in self.model.surfaces else piece
            parts.append(piece)
        return "".join(parts) + characters(waiting)


def characters(data: bytes) -> str:
    """UTF-8 text of ``data``, with one U+FFFD for every byte that belongs to no character."""
    return data.decode("utf-8", "surrogateescape").translate(LOST) if data else ""


LOST = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``ids array<int>`` to ``docs``: the token ids of ``text``, closed with the end id.

    Null and empty texts are a single end id. Rows are never joined or moved, so
    repeated rows, null ids and any other columns pass unchanged; a column
    already named ``ids`` is replaced. An empty table gives no rows.
    """

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = PieceCodec(model)
        for texts in batches:
            yield pd.Series([[*codec.encode(t or ""), model.end_id] for t in texts], dtype=object)

    return docs.withColumn("ids", ids("text"))


def decode_ids(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``text`` to ``docs``: the texts of ``ids``. Null and empty lists give an empty text; else as ``encode_texts``."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = PieceCodec(model)
        for lists in batches:
            yield pd.Series([codec.decode([] if x is None else list(x)) for x in lists], dtype=object)

    return docs.withColumn("text", text("ids"))


def round_trips(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every row: encodes and decodes in one pass, storing neither.

    Odd rows are treated as by ``encode_texts``; other columns are dropped.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = PieceCodec(model)
        decimal = {k: str(k) for k in [*codec.surface, *codec.byte_of]}
        for texts in batches:
            rows = []
            for text in texts:
                ids = [*codec.encode(text or ""), model.end_id]
                written = " ".join(map(decimal.__getitem__, ids))
                rows.append((len(ids), hashlib.sha256(written.encode()).hexdigest(), hashlib.sha256(codec.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("found")).select("doc_id", "found.*")


def piece_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    return round_trips(read_corpus(spark, tables_dir), read_piece_model())
