"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Plain identifiers are found in the text itself. Disguised ones ("ann [at] mail
dot com", digits spelled out, look-alike letters) are found in a normalised copy:
a transducer rewrites each disguise and remembers which source characters every
normalised one came from, so all spans are positions in the original text.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tasks

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other scripts that look like these Latin ones, and full-width forms.
LOOKALIKES = dict(zip("аеорсухіјѕԁһАВЕКМНОРСТХІЈЅΑΒΕΖΗΙΚΜΝΟΡΤΥΧο",
                      "aeopcyxijsdhABEKMHOPCTXIJSABEZHIKMNOPTYXo", strict=True)) | {
    chr(0xFEE0 + code): chr(code) for code in range(0x21, 0x7F)}
DIGIT_WORDS = {word: str(i) for i, word in enumerate(
    "zero one two three four five six seven eight nine".split())} | {"oh": "0"}

_LOOKALIKE = f"[{''.join(map(re.escape, LOOKALIKES))}]"
_DIGIT = f"(?:{'|'.join(DIGIT_WORDS)})"
_DOT = r"\s{0,3}[\[({<]\s{0,3}dot\s{0,3}[\])}>]\s{0,3}"
_AT = r"\s{0,3}[\[({<]\s{0,3}at\s{0,3}[\])}>]\s{0,3}"
#: The disguises. A bare " at " counts only before a name with a spelled-out dot.
_DISGUISE = re.compile(
    rf"(?P<at>{_AT}|\s{{1,3}}at\s{{1,3}}(?=[a-z0-9-]{{1,63}}(?:\s{{1,3}}dot\s|{_DOT})))"
    rf"|(?P<dot>{_DOT}|(?<=[a-z0-9-])\s{{1,3}}dot\s{{1,3}}(?=[a-z0-9]))"
    rf"|(?P<digits>\b{_DIGIT}(?:[ -]{{1,3}}{_DIGIT}){{6,}}\b)"
    rf"|(?P<letter>{_LOOKALIKE})", re.IGNORECASE | re.ASCII)
_LOOKS = re.compile(_LOOKALIKE)
_BRACKETED_AT = re.compile(r"[\[({<]\s{0,3}at\s{0,3}[\])}>]", re.IGNORECASE)
_DOT_WORD = re.compile(r"\bdot\b")


def may_be_disguised(text: str) -> bool:
    """A cheap test that every text with a disguise passes; most others fail it."""
    low = text.lower()
    return ("dot" in low and bool(_DOT_WORD.search(low))
            or any(c in low for c in "[({<") and bool(_BRACKETED_AT.search(low))
            or not text.isascii() and bool(_LOOKS.search(text))
            or sum(map(DIGIT_WORDS.__contains__, low.replace("-", " ").split())) >= 5)


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> list[Span]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        domain, start = _DOMAIN.match(text, at), at
        if domain:
            while start > free and text[start - 1] in _LOCAL:
                start -= 1
        if start < at:
            free = domain.end()
            found.append(("email", start, free))
        at = text.find("@", max(free, at + 1))
    return found


def plain_spans(text: str) -> list[Span]:
    """Identifiers written openly, by kind and then position; those of a kind do not overlap."""
    found = _emails(text) if "@" in text else []
    for match in _IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255
               for p in (part.lstrip("0") or "0" for part in match.group().split("."))):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 13:
            digits = re.sub("[ -]", "", match.group())
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *match.span()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in match.group()) <= 15:
                found.append(("phone", *match.span()))
    return found


def normalise(text: str) -> tuple[str, list[int], list[int], list[int]]:
    """The text without disguises, and its segments: normalised start, source start, source stop.

    Characters outside the rewritten places map one to one.
    """
    out: list[str] = []
    starts, sources, stops = [0], [0], [0]
    size = begin = 0

    def put(piece: str, start: int, stop: int) -> None:
        nonlocal size
        starts.append(size)
        sources.append(start)
        stops.append(stop)
        out.append(piece)
        size += len(piece)

    for match in _DISGUISE.finditer(text):
        put(text[begin:match.start()], begin, -1)
        kind, begin = match.lastgroup, match.start()
        if kind == "digits":
            for word in re.finditer(r"[A-Za-z]+", match.group()):
                put(DIGIT_WORDS[word.group().lower()], begin + word.start(), begin + word.end())
        else:
            new = {"at": "@", "dot": "."}.get(kind) or LOOKALIKES.get(match.group(), match.group())
            put(new, *match.span())
        begin = match.end()
    put(text[begin:], begin, -1)
    return "".join(out), starts, sources, stops


def disguised_spans(text: str) -> list[Span]:
    """Identifiers that appear once disguises are undone, as positions in ``text``."""
    if not may_be_disguised(text):
        return []
    clean, starts, sources, stops = normalise(text)
    found = []
    for kind, start, stop in plain_spans(clean):
        first, last = bisect_right(starts, start) - 1, bisect_right(starts, stop - 1) - 1
        if first == last and stops[first] < 0:
            continue  # wholly in the open
        begin = sources[first] + (start - starts[first] if stops[first] < 0 else 0)
        end = stops[last] if stops[last] >= 0 else sources[last] + stop - starts[last]
        found.append((kind, begin, end))
    return found


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Plain spans, and all spans: those and the disguised ones that no plain one covers."""
    plain = plain_spans(text)
    more = [s for s in disguised_spans(text)
            if not any(p[0] == s[0] and p[1] <= s[1] and s[2] <= p[2] for p in plain)]
    return plain, sorted(plain + more, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def _listing(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{stop}" for kind, start, stop in spans)


def _report(texts: list[str | None]) -> pa.Array:
    found = [find_spans(text or "") for text in texts]
    counts = {f"n_{kind}": pa.array([sum(s[0] == kind for s in spans) for _, spans in found],
                                    pa.int64()) for kind in KINDS}
    return tasks.fields(
        **counts,
        base_sha256=pa.array([hashlib.sha256(_listing(plain).encode()).hexdigest()
                              for plain, _ in found], pa.string()),
        spans=pa.array([_listing(spans) for _, spans in found], pa.string()))


def redact_text(text: str) -> str:
    """The text with each identifier replaced by its kind in brackets, such as ``[EMAIL]``.

    Where identifiers overlap, one mark stands for all of them, named for the first.
    """
    parts, end = [], 0
    for start, stop, kind in sorted((a, -b, kind) for kind, a, b in find_spans(text)[1]):
        if start >= end:
            parts += [text[end:start], f"[{kind.upper()}]"]
        end = max(end, -stop)
    return "".join((*parts, text[end:])) if parts else text


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, counts by kind, ``base_sha256`` over the plain spans, and all ``spans``.

    Spans read ``kind:start:stop`` in characters, ordered by kind and start,
    joined by commas. A null or empty text has none. Every row is reported, also
    with null or repeated ids; other columns are left out.
    """
    tasks.ship_package(docs.sparkSession)
    report = tasks.text_function(
        ", ".join(f"n_{kind} long" for kind in KINDS) + ", base_sha256 string, spans string",
        _report)
    return docs.select(F.col("doc_id").cast("long"),
                       report(F.col("text").cast("string")).alias("r")).select("doc_id", "r.*")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; ``n_chars``, if there, counts anew.

    Null texts stay null, and all other columns as they are.
    """
    tasks.ship_package(docs.sparkSession)
    clean = tasks.text_function("string", lambda texts: pa.array(
        [None if text is None else redact_text(text) for text in texts], pa.string()))
    done = docs.withColumn("text", clean("text"))
    if "n_chars" in docs.columns:
        done = done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return done


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every stored document."""
    return find_personal_data(tasks.read_documents(spark, tables_dir))
