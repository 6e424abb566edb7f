"""Find personal data in texts, disguised or not, at its place in the source.

Plain identifiers are matched in the text as it stands.  Then small
transducers rewrite what commonly hides them: look-alike letters, digits in
other scripts or spelled out, and words for ``@`` and ``.``.  The same patterns
run over the rewritten text, and each match is carried back to the characters
of the source that it came from.
"""

from __future__ import annotations

import hashlib
import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of Greek and Cyrillic that look like Latin ones, and the Latin ones.
_ALIKE = dict(zip("АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧο",
                  "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXo"))
# Characters that show nothing: soft hyphen, zero-width ones, word joiner, byte-order mark.
_UNSEEN = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Full-width forms, mathematical letters and digits of any script stand for one ASCII character.
_ALIKE |= {chr(c): plain for first, last in ((0x660, 0xE60), (0xFF01, 0xFF5F), (0x1D400, 0x1D800))
           for c in range(first, last)
           if len(plain := str(unicodedata.decimal(chr(c), "")) or unicodedata.normalize(
               "NFKC", chr(c))) == 1 and "!" <= plain <= "~"}
_DIGIT_WORDS = {
    word: str(digit) for words in (
        "zero one two three four five six seven eight nine",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "cero uno dos tres cuatro cinco seis siete ocho nueve")
    for digit, word in enumerate(words.split())}
_WORD = "(?:" + "|".join(sorted(_DIGIT_WORDS, key=len, reverse=True)) + ")"
_SPELLED = re.compile(rf"(?<!\w)(?:plus\W{{1,3}})?{_WORD}(?:[\s,.-]{{1,3}}(?:{_WORD}|[0-9]+)(?!\w)){{3,}}",
                      re.IGNORECASE)
_FEW_SPELLED = re.compile(rf"{_WORD}[\s,.-]+{_WORD}[\s,.-]")
_PART = re.compile(rf"plus|{_WORD}|[0-9]+", re.IGNORECASE)
_AT = r"(?:at|arroba|arobase)"
_DOT = r"(?:dot|punkt|punto|point)"
_HOST = r"[A-Za-z0-9-]+"
# White space before a bracket counts from its start, or not at all where an earlier match took it.
_BRACKETED = re.compile(rf"(?:(?<!\s)\s*+|)[\[({{<]\s*(?:({_AT}|@)|({_DOT}|\.))\s*[\])}}>]\s*", re.IGNORECASE)
_SPOKEN = re.compile(
    rf"(?<=\w)(?:\s+{_AT}\s+|\s*@\s*){_HOST}(?:(?:\s+{_DOT}\s+|\.){_HOST})+", re.IGNORECASE)
_SPOKEN_PART = re.compile(rf"\s+{_AT}\s+|\s*@\s*|\s+({_DOT})\s+", re.IGNORECASE)
_LOCAL_DOT = re.compile(rf"(?<=[\w%+-])\s+({_DOT})\s+(?=([A-Za-z0-9._%+-]+))", re.IGNORECASE)
# Before a host without spoken dots; "at this point" is too common to be one.
_CLEAR_DOTS = {"dot", "punkt", "punto"}
_NUMBER_DOT = re.compile(rf"(?<=[0-9])\s+{_DOT}\s+(?=[0-9])", re.IGNORECASE)
_HINTS = re.compile(r"[\[({<]\s*[aA@dDpP.]| dot | DOT | Dot | punkt | punto | point ")
# The blocks that hold all of these characters.
_RARE = re.compile("[\u00ad\u0370-\u04ff\u0660-\u0e60\u200b-\u200d\u2060\ufeff-\uff5f"
                   "\U0001d400-\U0001d7ff]")

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, each sought from its ``@``, so that the time grows with the text only."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        host = _DOMAIN.match(text, at) if start < at else None
        if host:
            yield start, host.end()
        free = host.end() if host else at + 1
        at = text.find("@", free)


def identifiers(text: str) -> list[Span]:
    """Kind, start and end of each identifier, by kind and then by start."""
    found: list[Span] = []
    found += [("email", *span) for span in _addresses(text)]
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in
               (part.lstrip("0") or "0" for part in m[0].split("."))):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text)
                  if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15]
    return found


class Rewritten:
    """A text with some parts replaced, which knows where each character came from."""

    def __init__(self, source: str, edits: list[tuple[int, int, str]]):
        """``edits`` replace ``source[start:end]``; they are in order and do not overlap."""
        parts, self._new, self._old, at, size = [], [0], [(0, 0)], 0, 0
        for start, end, text in edits:
            parts += [source[at:start], text]
            size += start - at
            self._new.append(size)
            self._old.append((start, end))
            size += len(text)
            self._new.append(size)
            self._old.append((end, end))
            at = end
        parts.append(source[at:])
        self.text = "".join(parts)

    def source(self, at: int, last: bool) -> int:
        """Where the character at ``at`` starts in the source, or ends if ``last``."""
        i = bisect_right(self._new, at) - 1
        start, end = self._old[i]
        if start == end:  # a copied stretch
            return start + at - self._new[i] + last
        return end if last else start


def _edits(pattern: re.Pattern, text: str, replace) -> list[tuple[int, int, str]]:
    return [(m.start(), m.end(), replace(m)) for m in pattern.finditer(text)]


def _letters(text: str) -> list[tuple[int, int, str]]:
    edits = _edits(_RARE, text, lambda m: "" if m[0] in _UNSEEN else _ALIKE.get(m[0], m[0]))
    return [e for e in edits if e[2] != text[e[0]]]


def _digits(text: str) -> list[tuple[int, int, str]]:
    """Runs of at least four digit words become digits; from nine on they read as a phone."""
    edits = []
    if _FEW_SPELLED.search(text.lower()):
        for m in _SPELLED.finditer(text):
            values = ["+" if p.lower() == "plus" else _DIGIT_WORDS.get(p.lower(), p)
                      for p in _PART.findall(m[0])]
            number = "".join(values)
            if 9 <= len(number) <= 12 and number[0] != "+":
                number = "+" + number
            edits.append((*m.span(), number))
    return edits


def _brackets(text: str) -> list[tuple[int, int, str]]:
    """Words and signs in brackets for ``@`` and ``.``."""
    if not _HINTS.search(text):
        return []
    return _edits(_BRACKETED, text, lambda m: "@" if m[1] else ".")


def _signs(text: str) -> list[tuple[int, int, str]]:
    """Bare words for ``@`` and ``.``, only where they form an address.

    Dots before the ``@`` must be spoken with a word that the host has too.
    """
    if not _HINTS.search(text):
        return []
    edits = []
    dots = {m.end(2): m for m in _LOCAL_DOT.finditer(text)}
    for m in _SPOKEN.finditer(text):
        parts = list(_SPOKEN_PART.finditer(m[0]))
        spoken = {p[1].lower() for p in parts if p[1]}
        start = m.start()
        while (dot := dots.get(start)) and dot[1].lower() in (spoken or _CLEAR_DOTS):
            edits.append((*dot.span(), "."))
            start = dot.start()
        if spoken or start < m.start():
            edits += [(m.start() + p.start(), m.start() + p.end(), "." if p[1] else "@") for p in parts]
    edits += _edits(_NUMBER_DOT, text, lambda m: ".")
    kept: list[tuple[int, int, str]] = []
    for edit in sorted(edits):
        if not kept or edit[0] >= kept[-1][1]:
            kept.append(edit)
    return kept


def disguised(text: str) -> list[Span]:
    """Identifiers that appear once the text is rewritten, at their source places."""
    steps, now = [], text
    for rewrite in (_letters, _digits, _brackets, _signs):
        if edits := rewrite(now):
            steps.append(Rewritten(now, edits))
            now = steps[-1].text
    if not steps:
        return []
    found = []
    for kind, start, end in identifiers(now):
        last = end - 1
        for step in reversed(steps):
            start, last = step.source(start, False), step.source(last, True) - 1
        found.append((kind, start, last + 1))
    return found


def personal_data(text: str | None) -> tuple[list[Span], list[Span]]:
    """The plain identifiers, and all: disguised ones are added unless a plain one covers them."""
    plain = identifiers(text or "")
    by_start = sorted((start, end) for _, start, end in plain)
    furthest = [0, *accumulate((end for _, end in by_start), max)]
    more = [s for s in disguised(text or "") if furthest[bisect_right(by_start, (s[1], len(text)))] < s[2]]
    return plain, sorted([*plain, *more], key=lambda s: (KINDS.index(s[0]), s[1]))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, the number of plain identifiers per kind, a digest of
    them, all ``spans`` as ``kind:start:end`` in code points, and ``n_disguised``.
    A null text counts as empty.
    """
    counts = [f"n_{kind}" for kind in KINDS]

    @F.pandas_udf(", ".join(f"{c} long" for c in counts)
                  + ", base_sha256 string, spans string, n_disguised long")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                plain, spans = personal_data(text)
                kinds = [kind for kind, _, _ in plain]
                rows.append((*map(kinds.count, KINDS),
                             hashlib.sha256(_listed(plain).encode()).hexdigest(),
                             _listed(spans), len(spans) - len(plain)))
            yield pd.DataFrame(rows, columns=[*counts, "base_sha256", "spans", "n_disguised"])

    return docs.select("doc_id", find(F.col("text").cast("string")).alias("found")).select(
        "doc_id", "found.*")
