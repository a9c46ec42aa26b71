"""Finding personal data in texts with Spark's own functions.

Each kind has a pattern that proposes spans. Checks confirm them: Luhn for card
numbers, the remainder modulo 97 for bank accounts (IBAN), ranges for addresses
and lengths for phone numbers. Kinds that a pattern and a check alone can't
tell from ordinary numbers also need a word nearby that speaks of them. Every
span gets a score from these three, and those below a threshold are left out.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 64  # lengths that are added up together when positions are found
NEAR = 40  # characters before and after a span in which context words count


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda a, n: a + n)


def matches(text: Column, pattern: str, needs: str = "") -> Column:
    """All matches from left to right, none overlapping, as ``start``, ``end`` (exclusive) and ``value``.

    Positions count code points. Spark's functions give the matches and the text
    between them; positions are running sums of their lengths, taken in blocks so
    that the work follows the number of matches. Texts without the string ``needs`` are
    taken to have none.
    """
    def place(values: Column, gaps: Column) -> Column:
        lengths = F.transform(values, lambda v, i: F.length(F.get(gaps, i)) + F.length(v))

        def ends(sizes: Column) -> Column:
            blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / BLOCK).cast("int")),
                                 lambda b: _total(F.slice(sizes, b * BLOCK + 1, F.lit(BLOCK))))
            return let(blocks, lambda sums: let(
                F.transform(sums, lambda s, b: _total(F.slice(sums, F.lit(1), b))),
                lambda before: F.transform(sizes, lambda n, i: F.get(before, F.floor(i / BLOCK).cast("int"))
                                           + _total(F.slice(sizes, F.floor(i / BLOCK).cast("int") * BLOCK + 1, i % BLOCK + 1)))))

        return let(lengths, lambda sizes: let(ends(sizes), lambda stops: F.transform(
            values, lambda v, i: F.struct((F.get(stops, i) - F.length(v)).alias("start"), F.get(stops, i).alias("end"), v.alias("value")))))

    found = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda v: let(F.split(text, pattern, -1), lambda g: place(v, g)))
    may = F.contains(text, F.lit(needs)) if needs else F.lit(True)
    return F.when(may & text.rlike(pattern), found).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the digits in ``value`` pass the Luhn check."""
    def sum_of(digits: Column) -> Column:
        at = F.sequence(F.lit(1), F.length(digits))
        doubled = F.transform(at, lambda i: let(F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1),
                                                lambda d: F.when(d > 9, d - 9).otherwise(d)))
        return _total(doubled)

    return let(_digits(value), lambda d: sum_of(d) % 10 == 0)


def mod_97(value: Column) -> Column:
    """Whether an IBAN's check digits fit: moved to the end and read as one number, it leaves 1."""
    def rest(iban: Column) -> Column:
        turned = F.concat(F.substring(iban, 5, 99), F.substring(iban, 1, 4))
        codes = F.transform(F.sequence(F.lit(1), F.length(iban)), lambda i: F.ascii(F.substring(turned, i, F.lit(1))))
        return F.aggregate(codes, F.lit(0), lambda a, c: F.when(c < 58, (a * 10 + c - 48) % 97).otherwise((a * 100 + c - 55) % 97))

    return let(F.replace(value, F.lit(" "), F.lit("")), lambda v: rest(v) == 1)


def _address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)


def _phone(value: Column) -> Column:
    return F.length(_digits(value)).between(8, 15)


@dataclass(frozen=True)
class Kind:
    """``likely`` is the score of a confirmed span; a context word adds 0.3."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column] | None
    likely: float
    context: str
    needs: str = ""


# Patterns use possessive repeats and look behind for the start of a run, so that
# long runs of letters or digits take one step for each character. Most look back only
# after a first fitting character, which few characters of a text are.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", None, 0.7, "mail|contact|write", "@"),
    Kind("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _address, 0.6, r"\bip\b|address|server|host"),
    Kind("card", r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])", luhn, 0.7, "card|visa|credit|karte|tarjeta|carte"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _phone, 0.6, "phone|call|tel|mobile|fax", "+"),
    Kind("iban", r"[A-Z](?<![A-Za-z0-9][A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])", mod_97, 0.7, "iban|account|konto|cuenta|compte"),
    Kind("short_card", r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){12,14}+(?![ -]?[0-9])", luhn, 0.3, "card|visa|credit|amex|karte|tarjeta|carte"),
    Kind("social_security", r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])", None, 0.3, r"\bssn\b|social security"),
)
BASE = ("email", "ip", "card", "phone")


def _found(text: Column, order: int, kind: Kind, threshold: float) -> Column:
    spans = matches(text, kind.pattern, kind.needs)
    if kind.confirm:
        spans = F.filter(spans, lambda s: kind.confirm(s["value"]))

    def scored(s: Column) -> Column:
        first = F.greatest(F.lit(1), s["start"] - NEAR + 1)
        nearby = F.lower(F.substring(text, first, s["end"] + NEAR + 1 - first))
        score = F.lit(kind.likely) + F.when(nearby.rlike(kind.context), 0.3).otherwise(0.0)
        return F.struct(F.lit(order).alias("order"), F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), score.alias("score"))

    return F.filter(F.transform(spans, scored), lambda s: s["score"] >= threshold)


def find_personal_data(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Add ``found``: all spans by kind in the order of ``KINDS``, then by position.

    Each has ``order``, ``kind``, ``start``, ``end`` (code points, end exclusive) and ``score``. A
    null text holds none. Spans of different kinds may overlap. A column of the
    input named ``found`` is replaced; all rows and other columns stay.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn("found", F.concat(*[_found(whole, i, kind, threshold) for i, kind in enumerate(KINDS)]))


def listed(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
