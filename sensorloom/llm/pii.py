"""Detect personally identifiable information (PII) in text using only built-in column functions.

Each recognizer's regex produces leftmost, non-overlapping candidate spans. Its validator accepts or rejects each one,
and a nearby context word boosts the score. Detection runs per row and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.llm.documents import bind

CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.35
_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII. Texts that do not match the cheap ``trigger`` prefilter are skipped."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    context: tuple[str, ...]
    trigger: str = "[0-9]"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.length(_extract_digits(match)).between(
        min_digits, max_digits
    )


def passes_luhn(match: Column) -> Column:
    """Check that the match has the 13 to 19 digits of a payment card and a valid Luhn check digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (1 + position % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(_extract_digits(match)), ""), weight_digit)
    checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return F.when(_digit_count_validator(13, 19)(match), checksum % 10 == 0).otherwise(
        False
    )


def passes_mod97(match: Column) -> Column:
    """Check that the match's uppercase letters and digits form an IBAN with valid mod-97 check digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.length(rotated).between(15, 34) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    )


def _is_ipv4(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_issued_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


_CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "carte",
    "karte",
    "kreditkarte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "telephone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

# The lookbehinds and possessive quantifiers do not affect what matches. They keep Java's regex engine running in
# linear time and prevent deep recursion.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        0.8,
        ("email", "e-mail", "mail", "contact", "courriel", "correo"),
        trigger="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ipv4,
        0.6,
        ("ip", "address", "host", "login"),
    ),
    Recognizer(
        "card", r"[0-9](?:[\x20-]?[0-9])++", passes_luhn, 0.65, _CARD_CONTEXT_WORDS
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _digit_count_validator(9, 15),
        0.6,
        _PHONE_CONTEXT_WORDS,
    ),
)

# At the default threshold, kinds with a base score below 0.5 are reported only near a context word.
EXTRA_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7} (?=[A-Z]{0,3}[0-9])[A-Z0-9]{1,4})\b",
        passes_mod97,
        0.8,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "listed_card",
        r"(?<=[0-9] )[0-9]{15,16}\b|\b[0-9]{15,16}(?= [0-9])",
        passes_luhn,
        0.5,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_issued_ssn,
        0.3,
        ("ssn", "social security", "taxpayer"),
    ),
    Recognizer(
        "local_phone",
        r"(?=[0-9(])(?<![\w+().-])(?<![0-9)] )"
        r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ /-])[0-9]{3,4}[ -]?[0-9]{3,4}(?![ -]?[0-9])",
        _digit_count_validator(9, 12),
        0.25,
        _PHONE_CONTEXT_WORDS,
    ),
)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by stride doubling. Appending to an array one element at a time would be quadratic."""

    def scan_level(totals: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            totals,
            lambda total, i: total + F.coalesce(F.get(totals, i - stride), F.lit(0)),
        )

    def scan_all_levels(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(values)))), values, scan_level
        )

    return bind(numbers, scan_all_levels)


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return one recognizer's validated, scored spans. Offsets are prefix sums of the match and gap lengths."""
    word_pattern = "|".join(rf"\Q{word}\E" for word in recognizer.context) or "(?!)"
    context_pattern = rf"(?iu)(?<!\p{{L}})(?:{word_pattern})(?!\p{{L}})"

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            context_size = F.lit(CONTEXT_CHARACTERS)
            context = F.concat_ws(
                " ",
                F.right(F.get(gaps, i), context_size),
                F.left(F.get(gaps, i + 1), context_size),
            )
            score = F.least(
                recognizer.score
                + CONTEXT_BONUS * context.rlike(context_pattern).cast("int"),
                F.lit(1.0),
            )
            match = F.get(matches, i)
            span = F.struct(F.lit(recognizer.kind), end - F.length(match), end, score)
            return F.when(recognizer.is_valid(match), span)

        lengths = F.transform(
            matches,
            lambda match, i: (F.length(F.get(gaps, i)) + F.length(match)).cast(
                "bigint"
            ),
        )
        return F.filter(
            F.transform(_prefix_sums(lengths), build_span),
            lambda span: span.isNotNull(),
        ).cast(_SPANS_TYPE)

    def build_spans_if_matched(matches: Column) -> Column:
        spans = bind(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans)

    return bind(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_if_matched
    )


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = BASE_RECOGNIZERS + EXTRA_RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``pii`` column of (kind, start, end, score) spans in the full ``text``, ordered by recognizer, then start.

    Offsets are zero-based code point positions with an exclusive end. Spans of different kinds may overlap. Null and
    empty texts have no spans. Each row is processed independently, including duplicates. Other columns pass through,
    and an existing ``pii`` column is replaced.
    """
    text = F.col("text").cast("string")
    triggers = list(dict.fromkeys(recognizer.trigger for recognizer in recognizers))

    def run_recognizers(triggered: Column) -> Column:
        spans_by_kind = (
            F.when(triggered[triggers.index(rec.trigger)], _find_spans(text, rec))
            for rec in recognizers
        )
        return F.concat(
            *(F.coalesce(spans, F.array().cast(_SPANS_TYPE)) for spans in spans_by_kind)
        )

    spans = bind(
        F.array(*(text.rlike(trigger) for trigger in triggers)), run_recognizers
    )
    return docs.withColumn(
        "pii", F.filter(spans, lambda span: span["score"] >= min_score)
    )
