"""Personal data in texts, also where it is disguised.

Plain identifiers are found by patterns in the text as it stands.  For
disguised ones the text is rewritten by small transducers: characters that
look like ASCII ones become those, spelled digits become digits, and "(at)" or
"dot" become the signs they stand for.  Every part of the rewritten text
remembers the source characters it came from, so what the same patterns find
there is reported at its place in the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.llm.spans import Span, span_column, span_report

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9][0-9.]*")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like the ASCII letters below them.
_LOOKS = "АВЕКМНОРСТУХЅІЈаеорсухѕіјԁһԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧο"
_LIKE = "ABEKMHOPCTYXSIJaeopcyxsijdhqwABEZHIKMNOPTYXo"
_LOOKALIKES = dict(zip(_LOOKS, _LIKE, strict=True))
_UNUSUAL = re.compile("[Ͱ-ԯ！-～\U0001d400-\U0001d7ff]")

_DIGITS = {word: str(n) for n, word in enumerate("zero one two three four five six seven eight nine".split())}
_DIGIT = rf"(?:{'|'.join(_DIGITS)})"
_OPEN, _CLOSE = r"\s{0,3}[\[({<]\s{0,3}", r"\s{0,3}[\])}>]\s{0,3}"
_BRACKETED = re.compile(rf"{_OPEN}(?:at|dot){_CLOSE}", re.ASCII | re.IGNORECASE)
_DISGUISE = re.compile(
    # three or more spelled digits in a row, "plus" before them, "dot" between them
    rf"(?P<digits>\b(?:plus[ -])?{_DIGIT}(?:[ -](?:dot[ -])?{_DIGIT}){{2,}}\b)"
    rf"|(?P<at>{_OPEN}at{_CLOSE})|(?P<dot>{_OPEN}dot{_CLOSE})", re.ASCII | re.IGNORECASE)
# The bare words count only within a whole address, each sign of which may be
# written in any way.  Words that no address follows are passed over at once.
_AT, _DOT = rf"(?:@| at |{_OPEN}at{_CLOSE})", rf"(?:\.| dot |{_OPEN}dot{_CLOSE})"
_ADDRESS = re.compile(rf"[a-z0-9_%+-]++(?:{_DOT}[a-z0-9_%+-]++)*+(?P<host>{_AT}[a-z0-9-]++(?:{_DOT}[a-z0-9-]++)++)?",
                      re.ASCII | re.IGNORECASE)
_BARE = re.compile(r" (?:(?P<at>at)|(?P<dot>dot)) ", re.IGNORECASE)
_HIDDEN_DOT = re.compile(rf" dot |{_OPEN}dot{_CLOSE}", re.ASCII | re.IGNORECASE)
_WORD = re.compile(r"[ -]?(\w+)[ -]?")
_HINTS = [f" {word} " for word in ("dot", *_DIGITS)]


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, looked for around each @ so that long texts take linear time."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost runs of four numbers joined by dots, looked for among digits and dots only."""
    for run in _DOTTED.finditer(text):
        if run[0].count(".") >= 3:
            for m in _IP.finditer(text, *run.span()):
                yield m.span()


def luhn(digits: str) -> bool:
    """The check sum that payment card numbers satisfy."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def identifiers(text: str) -> list[Span]:
    """Plain identifiers, leftmost and not overlapping within a kind."""
    found: list[Span] = [("email", *s) for s in emails(text)]
    found += [("ip", *s) for s in addresses(text)
              if all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255 for x in text[slice(*s)].split("."))]
    for m in _CARD.finditer(text):
        if 12 <= m.end() - m.start() and 12 <= len(d := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(d):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                found.append(("phone", *m.span()))
    return found


def plain_character(c: str) -> str:
    """The ASCII character that ``c`` imitates, else ``c``."""
    if c in _LOOKALIKES:
        return _LOOKALIKES[c]
    if unicodedata.decomposition(c).startswith(("<wide>", "<font>")):
        plain = unicodedata.normalize("NFKC", c)
        return plain if len(plain) == 1 and plain.isascii() else c
    return c


def may_be_disguised(text: str) -> bool:
    """A quick test that every text with an "at", "dot" or digit disguise passes."""
    if any(sign in text for sign in "[({<") and _BRACKETED.search(text):
        return True
    spaced = text.lower().replace("-", " ")
    return any(hint in spaced for hint in _HINTS)


#: A part of a rewritten text: its first character there, and the source span it
#: stands for.  The end is None if the part copies its source character by character.
Part = tuple[int, int, int | None]


def disguises(text: str) -> list[re.Match[str]]:
    """Disguised signs and digits in their order.

    "name at host.com" is left alone: with plain dots only, "at" is mostly just a word.
    """
    found = list(_DISGUISE.finditer(text))
    if _HIDDEN_DOT.search(text):
        for m in _ADDRESS.finditer(text):
            if m["host"] and _HIDDEN_DOT.search(m[0]):
                found += _BARE.finditer(text, *m.span())
    return sorted(found, key=lambda m: m.start())


def rewritten(text: str) -> tuple[str, list[Part]] | None:
    """The text without disguises and the parts it consists of; None if nothing is disguised."""
    folded = _UNUSUAL.sub(lambda m: plain_character(m[0]), text) if _UNUSUAL.search(text) else text
    out: list[str] = []
    parts: list[Part] = []
    length = done = 0

    def put(written: str, start: int, end: int | None = None) -> None:
        nonlocal length
        if written:
            out.append(written)
            parts.append((length, start, end))
            length += len(written)

    for m in disguises(folded) if may_be_disguised(folded) else ():
        if m.start() < done:  # within spelled digits
            continue
        put(folded[done:m.start()], done)
        if m.lastgroup in ("at", "dot"):
            put("@" if m.lastgroup == "at" else ".", *m.span())
        else:
            for word in _WORD.finditer(folded, m.start(), m.end()):
                w = word[1].lower()
                put(_DIGITS.get(w) or {"dot": ".", "plus": "+"}[w], *word.span(1))
        done = m.end()
    if not done and folded == text:
        return None
    put(folded[done:], done)
    return "".join(out), parts


def source_span(parts: list[Part], start: int, end: int) -> tuple[int, int]:
    """Where in the source the characters ``start`` to ``end`` of a rewritten text come from."""
    at, first, _ = parts[bisect_right(parts, start, key=itemgetter(0)) - 1]
    last_at, last, upto = parts[bisect_right(parts, end - 1, key=itemgetter(0)) - 1]
    return first + start - at, last + end - last_at if upto is None else upto


def find_personal_data(text: str) -> tuple[list[Span], list[Span]]:
    """Plain identifiers, and disguised ones that overlap no plain one of their kind."""
    plain = identifiers(text)
    other = rewritten(text)
    if other is None:
        return plain, []
    clear, parts = other
    known = {kind: [(a, b) for k, a, b in plain if k == kind] for kind in KINDS}
    hidden: list[Span] = []
    for kind, *span in identifiers(clear):
        start, end = source_span(parts, *span)
        before = bisect_left(known[kind], (end,))  # known spans that begin before this one ends
        if not before or known[kind][before - 1][1] <= start:
            hidden.append((kind, start, end))
    return plain, hidden


def personal_data(documents: DataFrame, text_col: str = "text", out_col: str = "personal_data") -> DataFrame:
    """Add the personal data found in ``text_col`` as a column of spans.

    Every row keeps its columns (one already named ``out_col`` is replaced);
    null and empty texts have no spans.
    """
    return documents.withColumn(out_col, span_column(F.col(text_col), find_personal_data, KINDS))


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts, digest and places of personal data in every document."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return span_report(personal_data(documents), "doc_id", "personal_data", KINDS)
