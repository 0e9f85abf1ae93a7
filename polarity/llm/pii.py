"""Personal data in texts: patterns propose spans, checks confirm them, context adjusts their scores.

Every kind has a pattern, a validator and a base score. Words that usually
stand next to such data raise the score of a span they precede. E-mail
addresses, IP addresses, payment cards and phone numbers count once their
validator accepts them; the other kinds must also reach the threshold.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm.words import blocks
from polarity.session import table_path

THRESHOLD = 0.7
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}")
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_SECRET = re.compile(r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{24,}+")
#: Characters of a bank account number by country.
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
        26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
        28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_IBAN_REST = {length: re.compile(rf"(?: ?[A-Z0-9]){{{length - 4}}}") for length in set(_IBAN_LENGTHS.values())}


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(text: str) -> bool:
    """Check digit of payment cards: every second digit from the right doubled, sum divisible by ten."""
    values = [int(c) for c in reversed(digits(text))]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def mod97(text: str) -> bool:
    """Check digits of bank account numbers (ISO 7064): rearranged and read as a number, 1 modulo 97."""
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses. Each @ is looked at once, so long runs without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        begin = done + len(text[done:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            yield begin, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Bank account numbers at their country's length, whatever follows them."""
    for head in _IBAN.finditer(text):
        length = _IBAN_LENGTHS.get(head[0][:2])
        rest = _IBAN_REST[length].match(text, head.end()) if length else None
        if rest:
            yield head.start(), rest.end()


def matches(pattern: re.Pattern) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (m.span() for m in pattern.finditer(text))


class Kind(NamedTuple):
    name: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    valid: Callable[[str], bool]
    score: float
    context: re.Pattern
    always: bool


def _context(words: str) -> re.Pattern:
    return re.compile(rf"(?<![^\W\d_])(?:{words})(?![^\W\d_])", re.IGNORECASE)


#: In the order in which spans with the same start are listed.
KINDS = (
    Kind("email", emails, lambda s: True, 0.7, _context("e-?mail|mail|contact|write"), True),
    Kind("ip", matches(_IP), lambda s: all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or "0") <= 255 for p in s.split(".")), 0.5, _context("ip|address|host|server"), True),
    Kind("card", matches(_CARD), lambda s: 14 <= len(digits(s)) <= 19 and luhn(s), 0.6, _context("card|visa|mastercard|credit|debit|pay"), True),
    Kind("phone", matches(_PHONE), lambda s: 10 <= len(digits(s)) <= 15, 0.6, _context("phone|tel|call|fax|mobile"), True),
    Kind("iban", ibans, mod97, 0.8, _context("iban|account|bank"), False),
    Kind("national_id", matches(_NATIONAL_ID), lambda s: s[:3] not in ("000", "666") and s[0] != "9" and s[4:6] != "00" and s[7:] != "0000", 0.4, _context("ssn|social security|taxpayer"), False),
    Kind("secret", matches(_SECRET), lambda s: len(set(s)) > 9, 0.4, _context("token|secret|password|passwd|api.?key|key"), False),
)
_ALWAYS = [kind.name for kind in KINDS if kind.always]


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) by start, then by kind; offsets count code points."""
    found = []
    for order, kind in enumerate(KINDS):
        for start, end in kind.propose(text):
            if kind.valid(text[start:end]):
                near = kind.context.search(text, max(0, start - CONTEXT_CHARS), start)
                score = round(kind.score + CONTEXT_BONUS * bool(near), 2)
                if kind.always or score >= THRESHOLD:
                    found.append((start, order, end, score))
    return [(KINDS[order].name, start, end, score) for start, order, end, score in sorted(found)]


def redacted(text: str) -> str:
    """The text with each span, or run of overlapping spans, replaced by its first kind in brackets."""
    parts, done = [], 0
    for kind, start, end, _ in find_spans(text):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


SPANS = "array<struct<kind string, start long, end long, score double>>"


def detect(docs: DataFrame) -> DataFrame:
    """Personal data of every document (doc_id, text): doc_id and spans.

    Returns one row per row. A null or empty text has no spans. Other columns
    are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
        for batch in batches:
            for block in blocks(batch):
                rows = [[dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t or "")] for t in block.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(rows, pa.list_(span))], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, f"doc_id long, spans {SPANS}")


def redact(docs: DataFrame) -> DataFrame:
    """The same rows and columns with personal data in `text` replaced by its kind in brackets; null stays null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                texts = [None if t is None else redacted(t) for t in block.column("text").to_pylist()]
                yield block.set_column(block.schema.get_field_index("text"), "text", pa.array(texts, block.column("text").type))

    return docs.mapInArrow(run, docs.schema)


def listed(spans) -> F.Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: str, kind: str) -> F.Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts by kind, a digest of the plain kinds and the list of all spans."""
    found = detect(spark.read.parquet(table_path(data_dir, "documents")))
    plain = F.filter("spans", lambda s: s["kind"].isin(_ALWAYS))
    counts = [count_of("spans", kind).alias(f"n_{kind}") for kind in _ALWAYS]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
