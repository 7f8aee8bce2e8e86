"""Personal data in plain and disguised form, located by character offsets.

Identifiers written openly are matched in the text itself. For disguised ones
(``jo [at] site (dot) org``, look-alike letters, spelled-out digits) the text is
rewritten piece by piece, with the source offsets of every piece kept; matches
in the rewritten text are then mapped back to the characters they came from.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import read_corpus

KINDS = ("email", "ip", "card", "phone")
FOUND = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_disguised long"

Span = tuple[int, int]

DIGITS_AND_LETTERS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
LOCAL = DIGITS_AND_LETTERS + "._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other alphabets and the ASCII letters that they look like.
OTHER_LETTERS = "аеорсухіјѕһԁԛԝӏгпАВЕКМНОРСТХІЈЅҮԌԚԜЗ" + "αγικνορυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" + "օսոցհ" + "ıɡɑ"
SEEN_AS = "aeopcyxijshdqwlrnABEKMHOPCTXIJSYGQW3" + "ayiknopuxABEZHIKMNOPTYX" + "ounqh" + "iga"


def plain_character(c: str) -> str | None:
    """The ASCII text that ``c`` stands for by the Unicode tables: full-width, mathematical and other forms, digits, dashes and spaces.

    Characters without a width stand for nothing. None for all that have no such text.
    """
    kind = unicodedata.category(c)
    if kind in ("Nd", "Pd", "Cf"):
        return {"Nd": str(unicodedata.decimal(c, "")), "Pd": "-", "Cf": ""}[kind]
    form = unicodedata.normalize("NFKC", c).replace("\u3002", ".")
    return form if form.isascii() else None


#: What stands for other characters: one for one, so that offsets stay, and those that change the length of the text.
FORMS = {c: plain for c in map(chr, range(0x80, 0x20000)) if (plain := plain_character(c)) is not None} | dict(zip(OTHER_LETTERS, SEEN_AS))
LOOKALIKES = str.maketrans({c: plain for c, plain in FORMS.items() if len(plain) == 1})
RESIZED = {c: plain for c, plain in FORMS.items() if len(plain) != 1}
RESIZING = re.compile("[" + re.escape("".join(RESIZED)) + "]")
DIGITS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
SIGNS = {"at": "@", "@": "@", "dot": ".", ".": ".", "plus": "+"}

#: Bracketed signs count anywhere, bare ones only within an address. Each sign of an address may be plain, bracketed
#: or bare, but a bare "at" needs a disguised dot after it: "look at site.org" is no address.
BRACKETED = re.compile(r"\s{0,3}[\[({<]\s{0,3}(at|dot|@|\.)\s{0,3}[\])}>]\s{0,3}", re.I)
BARE_SIGN = re.compile(r" (at|dot) ", re.I)
AT, DOT = (rf"(?:\s{{0,3}}[\[({{<]\s{{0,3}}{sign}\s{{0,3}}[\])}}>]\s{{0,3}}" for sign in ("(?:at|@)", r"(?:dot|\.)"))
AT, DOT, PART = AT + "|@)", DOT + "| dot )", r"[\w-]{1,63}"
ADDRESS = re.compile(
    rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+(?:{DOT}[\w.%+-]{{1,64}}+){{0,3}}"
    rf"(?:{AT}{PART}(?:\.|{DOT})| at {PART}(?:\.{PART}){{0,3}}{DOT}){PART}(?:(?:\.|{DOT}){PART}){{0,3}}(?!\w)",
    re.I,
)

#: Number words count in a row of four, in a row of two beside a digit or plus sign, and between digits.
DIGIT_WORD = "(?:" + "|".join(DIGITS) + ")"
NUMBER_WORD = "(?:plus|dot|" + "|".join(DIGITS) + ")"
SPELLED = re.compile(rf"(?<!\w){NUMBER_WORD}(?:[ -]{NUMBER_WORD})*+(?!\w)", re.I)
NAMED = re.compile(NUMBER_WORD, re.I)
AFTER_DIGIT, BEFORE_DIGIT = re.compile(r"[0-9+][ -]?$"), re.compile("[ -][0-9]")
#: What any disguise in a lower-cased text contains.
HINT = re.compile(
    rf"[\[({{<]\s{{0,3}}(?:at|dot|@|\.)\s{{0,3}}[\])}}>]| dot |{DIGIT_WORD}[ -](?:dot|{DIGIT_WORD})"
    rf"|[0-9+][ -]?{DIGIT_WORD}[ -][0-9]|plus[ -](?:[0-9]|{DIGIT_WORD})",
)


def emails(text: str) -> Iterator[Span]:
    """Leftmost non-overlapping addresses, found from each ``@`` outwards so long words cost no rescans."""
    end = 0
    for m in DOMAIN.finditer(text):
        before = text[max(end, text.rfind("@", end, m.start()) + 1):m.start()]
        if size := len(before) - len(before.rstrip(LOCAL)):
            end = m.end()
            yield m.start() - size, end


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def identifiers(text: str) -> dict[str, list[Span]]:
    """Spans of each kind that are written openly in ``text``."""
    found: dict[str, list[Span]] = {k: [] for k in KINDS}
    if "@" in text:
        found["email"] = list(emails(text))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found["ip"].append(m.span())
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := digits_of(m[0])) <= 19 and luhn(d):
            found["card"].append(m.span())
    if "+" in text:
        found["phone"] = [m.span() for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]
    return found


def disguises(text: str) -> list[tuple[int, int, str]]:
    """Non-overlapping ``(start, end, plain)``: stretches of ``text`` that stand for other characters."""
    found = [(*m.span(), SIGNS[m[1].lower()]) for m in BRACKETED.finditer(text)]
    if not text.isascii():
        found += [(*m.span(), RESIZED[m[0]]) for m in RESIZING.finditer(text)]
    for m in ADDRESS.finditer(text):
        found += [(s.start(), s.end(), SIGNS[s[1].lower()]) for s in BARE_SIGN.finditer(text, *m.span())]
    for m in SPELLED.finditer(text):
        words = list(NAMED.finditer(text, *m.span()))
        after, before = AFTER_DIGIT.search(text[max(0, m.start() - 2):m.start()]), BEFORE_DIGIT.match(text, m.end())
        named = [w[0].lower() for w in words]
        if not (len(words) > 3 or (after or before) and len(words) > 1 or before and (after or named == ["plus"])):
            continue
        last = m.start() - (named[0] == "dot" and text[m.start() - 1:m.start()] in (" ", "-") and after is not None)
        for w, name in zip(words, named):
            end = w.end() + (w is words[-1] and name in ("dot", "plus") and before is not None)
            found.append((last, end, (DIGITS | SIGNS)[name]))
            last = end
    found.sort()
    kept, end = [], 0
    for a, b, plain in found:
        if a >= end:
            kept.append((a, b, plain))
            end = b
    return kept


def plain_form(text: str) -> tuple[str, list[int], list[int]]:
    """The text without disguises, and where its pieces start, in it and in ``text``."""
    pieces, at, source = [], [0], [0]
    last = size = 0

    def add(piece: str, start: int) -> None:
        nonlocal size
        at.append(size)
        source.append(start)
        pieces.append(piece)
        size += len(piece)

    for a, b, plain in disguises(text):
        add(text[last:a], last)
        add(plain, a)
        last = b
    add(text[last:], last)
    at.append(size)
    source.append(len(text))
    return "".join(pieces), at, source


def disguised(text: str, open_spans: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Spans in ``text`` of identifiers that only show once it is rewritten; none lies within an open one of its kind."""
    found: dict[str, list[Span]] = {k: [] for k in KINDS}
    altered = not text.isascii() and not FORMS.keys().isdisjoint(set(text))
    seen = text.translate(LOOKALIKES) if altered else text
    if not altered and not HINT.search(text.lower()):
        return found
    plain, at, source = plain_form(seen)
    for kind, spans in identifiers(plain).items():
        taken = open_spans[kind]
        for a, b in spans:
            i, j = bisect_right(at, a) - 1, bisect_right(at, b - 1) - 1
            start = source[i] + a - at[i]
            end = source[j] + b - at[j] if at[j + 1] - at[j] == source[j + 1] - source[j] else source[j + 1]
            k = bisect_right(taken, start, key=lambda span: span[0]) - 1
            if k < 0 or taken[k][1] < end:
                found[kind].append((start, end))
    return found


def joined(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in sorted(spans[kind]))


def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        rows = []
        for text in texts:
            plain = identifiers(text or "")
            more = disguised(text or "", plain)
            both = {k: plain[k] + more[k] for k in KINDS}
            digest = hashlib.sha256(joined(plain).encode()).hexdigest()
            rows.append((*(len(plain[k]) for k in KINDS), digest, joined(both), sum(map(len, more.values()))))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in FOUND.split(", ")])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Locate e-mail addresses, IP addresses, card and phone numbers in ``docs(doc_id, text)``.

    Returns per row the number of openly written identifiers of each kind, the
    SHA-256 of their spans, all ``spans`` (``kind:start:end`` in code points, end
    exclusive, disguised ones included) and ``n_disguised``. Null texts count as
    empty. Repeated rows are each searched; other columns are ignored; an empty
    table gives no rows.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.pandas_udf(scan, FOUND)("text").alias("found")).select("doc_id", "found.*")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the personal data in its whole text."""
    return find_personal_data(read_corpus(spark, tables_dir))
