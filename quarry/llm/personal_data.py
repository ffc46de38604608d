"""Personal data in texts, disguised forms included.

E-mail addresses, IP addresses, card numbers and phone numbers are searched in the text as it
stands. Then rewriting rules undo common disguises: letters and digits that only look alike,
invisible characters, digits spelled as words, and "at" and "dot" written out. The same search runs
over the rewritten text, and what it finds there is mapped back to the characters it came from.

Spans count code points, end exclusive. Null texts have none.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.workers import map_batches

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9][0-9]*(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]

# Digits as words in English, German, French and Spanish.
DIGIT_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
    "oh": "0", "plus": "+",
}
# Greek and Cyrillic letters that look like Latin ones.
LOOKALIKES = dict(zip("АВЕЅІЈКМНОРСТУХаеѕіјорсухԁһԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοαν", "ABESIJKMHOPCTYXaesijopcyxdhqwABEZHIKMNOPTYXoav", strict=True))
_WORDS = "|".join(sorted(DIGIT_WORDS, key=len, reverse=True))
_AT, _DOT = r"(?:at|arroba|ät|chez|@)", r"(?:dot|punkt|point|punto|\.)"
_SPACED_DOT = r"\s+(?:dot|punkt|punto)\s+"
SPELLED = re.compile(rf"\b(?:{_WORDS})(?:[\s,-]+(?:{_WORDS}|[0-9]+))*\b", re.I)
# Runs of so many digits are one number; in shorter ones figures stay apart from the words beside them.
LONG_RUN = 7
LONE_WORD = re.compile(r"[\s,-]+[^\W\d]+")
DISGUISE = re.compile(
    rf"(?P<at>\s*[\[({{<]\s*{_AT}\s*[\])}}>]\s*|(?<=[\w])\s+at\s+(?=[\w-]+(?:\.[\w-]+)*(?:\s*[\[({{<]\s*{_DOT}\s*[\])}}>]|{_SPACED_DOT})))"
    rf"|(?P<dot>\s*[\[({{<]\s*{_DOT}\s*[\])}}>]\s*|(?<=[\w]){_SPACED_DOT}(?=[\w]))", re.I)
ODD = re.compile("[­Ͱ-ϿЀ-ԯ٠-٩۰-۹०-९​-‏‐-―⁠①-⑨﹒﹫﻿！-～\U0001d400-\U0001d7ff]")
HINT = re.compile(r"[\[({<]\s*(?:at|arroba|ät|chez|@|dot|punkt|point|punto|\.)\s*[\])}>]|\s(?:dot|punkt|punto)\s", re.I)


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    return sum(int(d) if i % 2 == 0 else (2 * int(d)) % 10 + int(d) // 5 for i, d in enumerate(reversed(digits))) % 10 == 0


def find_plain(text: str) -> list[Span]:
    """Spans (start, kind, end) as written, leftmost first and not overlapping within a kind."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if match := EMAIL.match(text, start):
            found.append((start, 0, match.end()))
            end = match.end()
        at = text.find("@", max(at + 1, end))
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = NOT_DIGIT.sub("", match[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((match.start(), 2, match.end()))
    for match in PHONE.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def rewrites(text: str) -> list[tuple[int, int, str]]:
    """What the rules replace: (start, end, replacement), in order and not overlapping."""
    found = []
    if ODD.search(text):
        for match in ODD.finditer(text):
            plain = LOOKALIKES.get(match[0])
            if plain is None:
                plain = "-" if "‐" <= match[0] <= "―" else unicodedata.normalize("NFKC", match[0])
                digit = unicodedata.digit(match[0], None)
                plain = str(digit) if digit is not None else "" if unicodedata.category(match[0]) == "Cf" else plain
            if plain != match[0]:
                found.append((match.start(), match.end(), plain))
    for match in SPELLED.finditer(text):
        words = list(re.finditer(r"[^\W_]+", match[0]))
        last, before = match.start(), ""
        for word in words:
            start, plain = match.start() + word.start(), DIGIT_WORDS.get(word[0].lower())
            if start > last and (len(words) >= LONG_RUN or before == "+" or before and plain):
                found.append((last, start, ""))
            last, before = match.start() + word.end(), plain or ""
            found.append((start, last, plain or word[0]))
    if HINT.search(text):
        found += [(m.start(), m.end(), "@" if m["at"] else ".") for m in DISGUISE.finditer(text)]
    kept, end = [], 0
    for start, stop, plain in sorted(found):
        if start >= end:
            kept.append((start, stop, plain))
            end = stop
    return kept


def find_disguised(text: str, plain: list[Span]) -> list[Span]:
    """Spans that only the rewritten text shows: not within one of the same kind in ``plain``, but perhaps around it."""
    changes = rewrites(text)
    if not changes:
        return []
    pieces, places, sources, at, length = [], [0], [0], 0, 0
    for start, stop, new in changes:
        # each stretch of the rewritten text knows where it starts here and in the source
        pieces += [text[at:start], new]
        length += start - at
        places.append(length)
        sources.append(start)
        length += len(new)
        places.append(length)
        sources.append(stop)
        at = stop
    pieces.append(text[at:])

    def source(place: int, is_end: bool) -> int:
        i = bisect_right(places, place - is_end) - 1
        if i % 2:  # inside a replacement
            return changes[i // 2][1] if is_end else changes[i // 2][0]
        return sources[i] + place - places[i]

    # spans of one kind do not overlap, so only the last one that starts no later can hold another
    by_kind = [sorted((s, e) for s, k, e in plain if k == kind) for kind in range(len(KINDS))]
    found = []
    for start, kind, end in find_plain("".join(pieces)):
        span = (source(start, False), kind, source(end, True))
        before = bisect_right(by_kind[kind], (span[0], len(text)))
        if before:
            known = by_kind[kind][before - 1][1]
            # a single digit word after a phone number belongs to the sentence
            if span[2] <= known or KINDS[kind] == "phone" and LONE_WORD.fullmatch(text, known, span[2]):
                continue
        found.append(span)
    return found


def written(spans: list[Span]) -> str:
    """``kind:start:end`` of each span by start, then kind, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, counts by kind and ``plain`` (spans as written), and ``spans``
    (those in disguise as well)."""
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: list[list[int]] = [[] for _ in KINDS]
            plain, every = [], []
            for text in batch.column("text").to_pylist():
                found = find_plain(text or "")
                for kind, column in enumerate(counts):
                    column.append(sum(k == kind for _, k, _ in found))
                plain.append(written(found))
                every.append(written(found + find_disguised(text or "", found)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts), pa.array(plain, pa.string()), pa.array(every, pa.string())],
                                             names=["doc_id", *(f"n_{k}" for k in KINDS), "plain", "spans"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), step,
                       "doc_id long, " + ", ".join(f"n_{k} long" for k in KINDS) + ", plain string, spans string")


def mask(text: str | None) -> str | None:
    """The text with every span found replaced by its kind in square brackets."""
    if text is None:
        return None
    plain = find_plain(text)
    parts, at = [], 0
    for start, kind, end in sorted(plain + find_disguised(text, plain)):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
