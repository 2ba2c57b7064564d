"""Finds personal data in texts, disguised or not, at its place in the original.

Plain identifiers are matched on the text as it stands. A chain of rewriting steps then undoes
common disguises: look-alike letters and invisible characters, spelled-out digits, and
"at"/"dot" written as words or in brackets. Each step remembers which source characters every
rewritten one came from, so what the same detectors find in the rewritten text is reported
as a span of the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,plain:boolean>>"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic and Greek letters above the Latin ones they look like.
LOOKALIKES = str.maketrans(
    "авгеікјмнорсѕтухԁһԛԝАВЕЅІЈКМНОРСТУХαεηικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "abreikjmhopcstyxdhqwABESIJKMHOPCTYXaenikvoptuxABEZHIKMNOPTYX",
)
#: Soft hyphen, zero-width spaces and joiners, byte order mark.
_INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
_UNUSUAL = re.compile(r"[^\x00-\xac\xae-\u024f]")
_FULL_STOPS = "\u3002\uff61\u2024"

DIGIT_WORDS = {w: str(n) for n, w in enumerate("zero one two three four five six seven eight nine".split())}
_DOT = r"(?:\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+)"
_SPELLED = rf"\b(?:{'|'.join(DIGIT_WORDS)})\b"
_NUMBER = rf"(?:(?:\bplus\s+|\+\s*)?{_SPELLED}(?:(?:{_DOT}|[\s,-]+){_SPELLED})+)"
_AT = (
    r"(?:\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*|\s+@\s*(?=[a-z0-9])|(?<=[a-z0-9])@\s+"
    rf"|\s+at\s+(?=[a-z0-9-]+(?:{_DOT}[a-z0-9-]+)+))"
)
_DISGUISE = re.compile(rf"(?P<number>{_NUMBER})|(?P<at>{_AT})|(?P<dot>{_DOT})", re.IGNORECASE)
_ONES = re.compile(r"\bone[\s,-]+one\b")
_PAIR = re.compile(rf"{_SPELLED}[\s,-]+{_SPELLED}")
_NUMBER_PART = re.compile(rf"(?P<dot>{_DOT})|(?P<plus>plus|\+)|(?P<digit>{_SPELLED})", re.IGNORECASE)
#: A text without any of these has no disguise that the second step could undo.
_HINT = re.compile(r"\bdot\b|[\[({<]\s*(?:at|@|\.)\s*[\])}>]|\s@|@\s", re.IGNORECASE)


def luhn(digits: str) -> bool:
    """Whether the digits of a card number pass its check sum."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ sign: the longest name before it, then a dotted domain."""
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def plain_spans(text: str) -> list[tuple[int, str, int]]:
    """Undisguised identifiers as ``(start, kind, end)``; per kind leftmost first, without overlaps."""
    found = [(a, "email", b) for a, b in emails(text)]
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m.group().split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append((m.start(), "ip", m.end()))
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), "card", m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum("0" <= c <= "9" for c in m.group()) <= 15:
                found.append((m.start(), "phone", m.end()))
    return found


class Rewritten:
    """A text after one rewriting step, with the way back to the text before it."""

    def __init__(self, source: str, pattern: re.Pattern, rewrite: Callable[[re.Match], list[tuple[str, int, int]]]):
        """``rewrite`` turns a match into pieces: new text, and the source span it stands for."""
        self.parts: list[str] = []
        #: Per piece: where it starts in the new text, its source span, and whether it was copied.
        self.starts: list[int] = []
        self.spans: list[tuple[int, int, bool]] = []
        self.size, read = 0, 0
        for m in pattern.finditer(source):
            self._add(source[read : m.start()], read, m.start(), True)
            for new, start, end in rewrite(m):
                self._add(new, start, end, False)
            read = m.end()
        self._add(source[read:], read, len(source), True)
        self.text = "".join(self.parts)

    def _add(self, new: str, start: int, end: int, copied: bool) -> None:
        if new:
            self.parts.append(new)
            self.starts.append(self.size)
            self.spans.append((start, end, copied))
            self.size += len(new)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """The source characters behind a span of the new text."""
        first, last = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        a, _, copied = self.spans[first]
        from_ = a + start - self.starts[first] if copied else a
        b, to, copied = self.spans[last]
        return from_, b + end - self.starts[last] if copied else to


def plain_letter(m: re.Match) -> list[tuple[str, int, int]]:
    """The ASCII character that an unusual one looks like, nothing for an invisible one, else itself."""
    c = m.group()
    if c in _INVISIBLE:
        new = ""
    elif c in _FULL_STOPS:
        new = "."
    else:
        digit = unicodedata.decimal(c, None)
        new = c.translate(LOOKALIKES) if digit is None else str(digit)
        new = unicodedata.normalize("NFKC", new)
        new = new if len(new) == 1 and new.isascii() else c
    return [(new, m.start(), m.end())]


def plain_words(m: re.Match) -> list[tuple[str, int, int]]:
    """Digits for a spelled number, ``@`` and ``.`` for their disguises."""
    if m["at"]:
        return [("@", m.start(), m.end())]
    if m["dot"]:
        return [(".", m.start(), m.end())]
    parts = [(p, m.start() + p.start(), m.start() + p.end()) for p in _NUMBER_PART.finditer(m.group())]
    new = ["." if p["dot"] else "+" if p["plus"] else DIGIT_WORDS[p.group().lower()] for p, _, _ in parts]
    if 10 <= len(new) <= 15 and "".join(new).isdigit():
        new[0] = "+" + new[0]  # nobody spells out so long a number but one to call
    return [(c, start, end) for c, (_, start, end) in zip(new, parts)]


def _spells_numbers(lower: str) -> bool:
    """Whether a text may hold a spelled-out number. "one" is too common a syllable to count alone."""
    others = sum(lower.count(word) for word in DIGIT_WORDS if word != "one")
    return others >= 2 or bool((_PAIR if others else _ONES).search(lower))


def disguised_spans(text: str) -> list[tuple[int, str, int]]:
    """Identifiers that show once disguises are undone, as spans of the source text."""
    steps = []
    if _UNUSUAL.search(text):
        steps.append(Rewritten(text, _UNUSUAL, plain_letter))
        text = steps[-1].text
    if _HINT.search(text) or _spells_numbers(text.lower()):
        steps.append(Rewritten(text, _DISGUISE, plain_words))
        text = steps[-1].text
    if not steps:
        return []
    found = []
    for start, kind, end in plain_spans(text):
        if kind == "email" and not text[start:end].rpartition(".")[2].isalpha():
            continue
        for step in reversed(steps):
            start, end = step.source_span(start, end)
        found.append((start, kind, end))
    return found


def personal_spans(text: str) -> list[dict]:
    """All identifiers by start, then kind; a disguised one counts if it reaches beyond the plain ones."""
    plain = plain_spans(text)
    hidden = [
        (a, kind, b) for a, kind, b in disguised_spans(text)
        if not any(kind == k and start <= a and b <= end for start, k, end in plain)
    ]
    spans = [(a, KINDS.index(kind), b, True) for a, kind, b in plain]
    spans += [(a, KINDS.index(kind), b, False) for a, kind, b in hidden]
    return [{"kind": KINDS[k], "start": a, "end": b, "plain": p} for a, k, b, p in sorted(spans)]


def masked(text: str, spans: list[dict]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, read = [], 0
    for span in spans:
        if span["start"] >= read:
            parts += [text[read : span["start"]], f"[{span['kind'].upper()}]"]
        read = max(read, span["end"])
    return "".join([*parts, text[read:]])


def find_personal_data(text: Column | str) -> Column:
    """Spans of personal data in whole texts: ``kind``, ``start``, ``end`` and ``plain``.

    Places count characters (code points), ends are exclusive. ``plain`` spans match as
    written; the others are disguised. NULL and empty texts have no spans.
    """

    @F.arrow_udf(SPANS)
    def find(column: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))
        return pa.array([personal_spans(value.as_py() or "") for value in column], kind)

    return find(text)


def mask_personal_data(text: Column | str, spans: Column | str) -> Column:
    """The text with its spans replaced by ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``; NULL stays NULL."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array(
            [masked(t.as_py(), s.as_py()) if t.is_valid and s.is_valid and len(s) else t.as_py() for t, s in zip(texts, found)],
            pa.string(),
        )

    return mask(text, spans)
