"""Personal data in texts: e-mail and IP addresses, card and phone numbers, plain or disguised.

Plain identifiers are found first. Then two transducers rewrite the text and
remember where every rewritten piece came from:

* one folds look-alike characters (other scripts, full-width and styled forms)
  to the ASCII character they imitate, one for one;
* one turns spelled digits into digits, "at" and "dot" disguises into ``@`` and
  ``.``, and removes invisible characters.

The same detection runs on the rewritten text, and what it finds is mapped back
to the characters of the source text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
NUMERIC = re.compile(r"[0-9][0-9 .-]{5,}+")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like an ASCII letter, each with that letter.
LOOKALIKES = {"а": "a", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "ӏ": "l", "о": "o", "р": "p",
              "ѕ": "s", "х": "x", "у": "y", "α": "a", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "υ": "u",
              "А": "A", "В": "B", "С": "C", "Е": "E", "Н": "H", "І": "I", "К": "K", "М": "M", "О": "O", "Р": "P",
              "Т": "T", "Х": "X", "Ο": "O", "Α": "A", "Β": "B", "Ε": "E", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N"}
DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
               "seven": "7", "eight": "8", "nine": "9"}


def _folding() -> dict[int, str]:
    """Every character that stands for one ASCII character: styled forms, digits of any script, look-alikes."""
    table = {}
    for code in (*range(0xA0, 0xD800), *range(0xF900, 0x20000)):
        plain = unicodedata.normalize("NFKC", chr(code))
        digit = unicodedata.decimal(chr(code), None)
        if digit is not None:
            table[code] = str(digit)
        elif len(plain) == 1 and " " <= plain <= "~":
            table[code] = plain
    return table | {ord(c): plain for c, plain in LOOKALIKES.items()}


FOLDING = _folding()
# Finds every folded character; it also stops at others beyond the Latin letters, which the table leaves as they are.
FOLDED = re.compile(f"[{''.join(chr(c) for c in FOLDING if c < 0x250)}\u0250-\U0010ffff]")

_DIGIT = rf"(?:{'|'.join(DIGIT_WORDS)})"
_DOT = r"(?:\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+)"
REWRITES = re.compile(
    rf"(?P<digits>\b{_DIGIT}(?:[\s-]+{_DIGIT})*\b)"
    rf"|(?P<plus>\bplus\s+(?=[0-9]|{_DIGIT}\b))"
    rf"|(?P<dot>{_DOT})"
    rf"|(?P<at>\s*[\[({{<]\s*(?:at|@)\s*[\])}}>]\s*|\s+at\s+(?!(?:the|an?|this|that|each|every)\b)(?=[A-Za-z0-9-]+{_DOT}))"
    r"|(?P<hidden>[\u00ad\u200b-\u200d\u2060\ufeff]+)", re.IGNORECASE)
# What a text must hold for a rewrite to complete an identifier, in forms that are cheap to look for.
MARKS = re.compile(r"[\[({<]\s*(?:[aA][tT]|@|\.)\s*[\])}>]")
HIDDEN = re.compile(r"[­​-‍⁠﻿]")
MARK_WORDS = (*(w for w in DIGIT_WORDS if w not in ("oh", "one")), "one one", "one-one", "plus ")
SPELLED = re.compile(rf"\b(?:{_DIGIT}[\s-]+{_DIGIT}|plus\s+[0-9]+)\b")
DOT_WORD = re.compile(r"\bdot\b")


def _disguised(text: str) -> bool:
    lowered = text.lower()
    return ((any(w in lowered for w in MARK_WORDS) and SPELLED.search(lowered) is not None)
            or ("dot" in lowered and DOT_WORD.search(lowered) is not None)
            or MARKS.search(text) is not None or (not text.isascii() and HIDDEN.search(text) is not None))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Identifiers written plainly: (kind, start, end), by kind, then start."""
    found, done = [], 0
    for m in DOMAIN.finditer(text):
        before = text[done:m.start()]
        local = len(before) - len(before.rstrip(LOCAL))
        if local:
            found.append(("email", m.start() - local, m.end()))
            done = m.end()
        else:
            done = max(done, m.start())
    runs = [m.span() for m in NUMERIC.finditer(text)]  # each address and card number lies within one
    for m in (m for run in runs for m in IP.finditer(text, *run)):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in (m for run in runs for m in CARD.finditer(text, *run)):
        if 16 <= m.end() - m.start() and 16 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _replacement(m: re.Match) -> str:
    if m.lastgroup == "digits":
        return "".join(DIGIT_WORDS[w] for w in re.split(r"[\s-]+", m[0].lower()))
    return {"plus": "+", "dot": ".", "at": "@", "hidden": ""}[m.lastgroup]


def rewrite(text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The text without disguises, and its edits: (start, end) there and (start, end) in the source."""
    plain = text.translate(FOLDING) if not text.isascii() and FOLDED.search(text) else text
    if not _disguised(plain):
        return plain, []
    parts, edits, done, length = [], [], 0, 0
    for m in REWRITES.finditer(plain):
        new = _replacement(m)
        parts += [plain[done:m.start()], new]
        length += m.start() - done
        edits.append((length, length + len(new), *m.span()))
        length, done = length + len(new), m.end()
    return "".join([*parts, plain[done:]]), edits


def _source_span(edits: list[tuple[int, int, int, int]], starts: list[int], start: int, end: int) -> tuple[int, int]:
    """Where ``start`` to ``end`` of the rewritten text lies in the source; a cut edit counts whole."""
    def place(at: int, last: bool) -> int:
        i = bisect_right(starts, at) - 1
        if i < 0:
            return at + last
        new_start, new_end, old_start, old_end = edits[i]
        return (old_end if last else old_start) if at < new_end else at - new_end + old_end + last
    return place(start, False), place(end - 1, True)


def spans(text: str | None) -> list[tuple[str, int, int, bool]]:
    """All identifiers: (kind, start, end, disguised), by kind, then start, in characters of ``text``.

    A disguised one is reported only where it touches no plain one. Null and
    empty texts have none.
    """
    if not text:
        return []
    found = [(*s, False) for s in plain_spans(text)]
    plain, edits = rewrite(text)
    if plain is not text:
        starts, taken = [e[0] for e in edits], sorted((a, b) for _, a, b, _ in found)
        for kind, a, b in plain_spans(plain):
            start, end = _source_span(edits, starts, a, b)
            i = bisect_right(taken, (end - 1, len(text) + 1))
            if text[start:end] != plain[a:b] and not (i and taken[i - 1][1] > start):
                found.append((kind, start, end, True))
        found.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
    return found


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of (kind, start, end, disguised).

    Positions count characters, the end is exclusive. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "disguised"), s)) for s in spans(t.as_py())] for t in batch[1]]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(found, _SPANS)], names=["id", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, spans array<struct<kind:string,start:int,end:int,disguised:boolean>>"
                           ).withColumnRenamed("id", id_col)


def mask(text: str | None) -> str | None:
    """The text with each identifier replaced by its kind in square brackets; overlapping ones become one."""
    if not text or not (found := sorted((a, b, kind) for kind, a, b, _ in spans(text))):
        return text
    parts, done = [], 0
    for start, end, kind in found:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def masked(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` masked; null texts stay null, other columns are kept."""
    @F.pandas_udf("string")
    def hide(texts):
        return texts.map(mask, na_action="ignore")

    return docs.withColumn(text_col, hide(F.col(text_col)))
