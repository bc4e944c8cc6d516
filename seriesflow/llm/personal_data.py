"""PII detection and redaction using only built-in Spark functions, with no shuffle.

Each recognizer finds candidate spans with a regex, validates them (by checksum or range check), and
adjusts their scores using context words. Patterns use possessive quantifiers and cannot start
matching inside a character run, so matching takes linear time and cannot overflow the stack.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.columns import let, running, text_or_empty

MIN_SCORE = 0.5
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2
CHARS_BEFORE, CHARS_AFTER = 40, 20
# Context words suggesting that a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "serial",
    "version",
    "isbn",
    "sku",
    "tracking",
)

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    `needs` is a prefilter: every match of `pattern` must contain one of its characters, and texts
    with none are skipped. `score` is the base score of a valid match before context adjustments.
    """

    kind: str
    pattern: str
    needs: str
    score: float
    context_words: Sequence[str]
    is_valid: Callable[[Column], Column] = lambda match: F.lit(True)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.length(_extract_digits(match)).between(
        min_digits, max_digits
    )


def passes_luhn(match: Column) -> Column:
    """Check whether the digits in `match` have a valid Luhn checksum."""

    def compute_term(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(F.split(F.reverse(_extract_digits(match)), ""), compute_term)
    return F.aggregate(terms, F.lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(match: Column) -> Column:
    """Validate the IBAN checksum: move the first four characters last, map A-Z to 10-35, expect 1 mod 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.when(
        _make_digit_count_validator(min_digits, max_digits)(match), passes_luhn(match)
    )


def _is_ip_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


_DIGITS = "0123456789"
_EMAIL_LOCAL_CHAR_PATTERN = "[A-Za-z0-9._%+-]"
_QUOTE_PATTERN = """["']"""
_ASSIGNMENT_PATTERN = f"[=:] ?{_QUOTE_PATTERN}?"
_CARD_CONTEXT_WORDS = ("card", "credit", "debit", "visa", "mastercard")
_PHONE_CONTEXT_WORDS = ("phone", "tel", "call", "mobile", "fax")

# These base scores are high enough that context cannot push a valid match below `MIN_SCORE`.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        rf"(?:(?<!{_EMAIL_LOCAL_CHAR_PATTERN})|\G){_EMAIL_LOCAL_CHAR_PATTERN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        score=0.9,
        context_words=("email", "e-mail", "mail", "contact"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        needs=_DIGITS,
        score=0.75,
        context_words=("ip", "host", "server", "address"),
        is_valid=_is_ip_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){15,}+",
        needs=_DIGITS,
        score=0.8,
        context_words=_CARD_CONTEXT_WORDS,
        is_valid=_make_card_validator(16, 19),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs="+",
        score=0.75,
        context_words=_PHONE_CONTEXT_WORDS,
        is_valid=_make_digit_count_validator(8, 15),
    ),
)

# Recognizers with a base score below `MIN_SCORE` need a nearby context word to reach the threshold.
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"[A-Z](?<!\w\w)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        needs=_DIGITS,
        score=0.8,
        context_words=("iban", "account", "bank", "transfer"),
        is_valid=passes_mod_97,
    ),
    Recognizer(
        "short_card",
        r"[0-9](?<![0-9][ -]?[0-9])(?:[ -]?[0-9]){12,14}+(?![ -]?[0-9])",
        needs=_DIGITS,
        score=0.3,
        context_words=("card", "credit", "amex", "diners", "visa"),
        is_valid=passes_luhn,
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+][ .-]?\([0-9]|[\w+][0-9]|[0-9][ .-]?[(0-9])"
        r"[0-9]{2,3}\)?[ .-][0-9]{3}[ .-][0-9]{4}\b",
        needs=_DIGITS,
        score=0.3,
        context_words=_PHONE_CONTEXT_WORDS,
        is_valid=_make_digit_count_validator(10, 11),
    ),
    # The core card and phone patterns also consume adjacent numbers, so the whole match fails validation.
    Recognizer(
        "adjoining_card",
        r"[0-9](?<![0-9]{2})(?:(?<=[0-9][ -].)[0-9]{15,18}+(?![0-9])|[0-9]{15,18}+(?=[ -][0-9]))",
        needs=_DIGITS,
        score=0.6,
        context_words=_CARD_CONTEXT_WORDS,
        is_valid=passes_luhn,
    ),
    Recognizer(
        "adjoining_phone",
        r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}(?=[ ().-]++[0-9])",
        needs="+",
        score=0.6,
        context_words=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        needs="-",
        score=0.55,
        context_words=("ssn", "social security"),
        is_valid=_is_social_security_number,
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+",
        needs=_DIGITS,
        score=0.3,
        context_words=("token", "key", "secret", "password", "bearer"),
        is_valid=lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
    ),
    Recognizer(
        "password",
        rf"(?<={_ASSIGNMENT_PATTERN})(?<=(?i:password|passphrase|passwd|pwd){_QUOTE_PATTERN}? ?{_ASSIGNMENT_PATTERN})"
        r"""[^\s"']{6,}+""",
        needs="=:",
        score=0.6,
        context_words=("user", "username", "login", "account"),
        # Require a digit to avoid false positives in prose or code, such as "Password: required".
        is_valid=lambda match: match.rlike("[0-9]"),
    ),
    Recognizer(
        "access_key",
        # The documented format of AWS access key ids.
        r"A(?<!\wA)[KS]IA[A-Z0-9]{16}\b",
        needs="I",
        score=0.8,
        context_words=("key", "access", "credentials"),
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add or replace `spans` with the `kind`, `start`, `end` and `score` of all PII in the full `text`.

    Offsets are zero-based code point positions with exclusive ends. Spans are ordered by recognizer,
    then by start. Each kind uses leftmost, non-overlapping matches; a match that fails validation is
    dropped and its substrings are not retried. Spans of different kinds may overlap.

    All rows and other columns are preserved. Null or empty text has no spans.
    """
    text = text_or_empty()
    char_sets = sorted({recognizer.needs for recognizer in recognizers})
    prefilters = [
        F.exists(F.lit(list(chars)), lambda char: F.contains(text, char))
        for chars in char_sets
    ]

    def find_candidates(has_chars: Column) -> Column:
        span_arrays = [
            F.when(has_chars[char_sets.index(r.needs)], _find_spans(text, r))
            for r in recognizers
        ]
        return F.flatten(F.array_compact(F.array(*span_arrays)))

    candidates = let(F.array(*prefilters), find_candidates)
    return docs.withColumn(
        "spans", F.filter(candidates, lambda span: span["score"] >= min_score)
    )


def redact(docs: DataFrame) -> DataFrame:
    """Replace the `spans` in each `text` with a placeholder for their kind, such as `[EMAIL]`.

    Overlapping spans are merged and use the earliest span's placeholder, with ties going to the
    longest. Texts without spans, including nulls, are unchanged.
    """
    text, spans = F.col("text"), F.col("spans")
    redacted = F.when(F.size(spans) > 0, _redact_spans(text, spans))
    return docs.withColumn("text", redacted.otherwise(text))


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return one recognizer's spans, or null if nothing matches. Invalid matches get a null score.

    Offsets are cumulative lengths of the matches and the gaps between them, which cover the text.
    Context windows are taken from the original text, so they can extend past adjacent matches.
    """

    def locate_spans(bindings: Column) -> Column:
        gaps = bindings["gaps"]
        matches = bindings["matches"]
        utf32_text = bindings["wide"]

        def build_span(end: Column, index: Column) -> Column:
            start = end - F.length(matches[index])
            left_context = _substring_utf32(
                utf32_text, F.greatest(start - CHARS_BEFORE, F.lit(0)), start
            )
            context = F.concat_ws(
                " ", left_context, _substring_utf32(utf32_text, end, end + CHARS_AFTER)
            )
            score = F.when(
                recognizer.is_valid(matches[index]), _score_match(recognizer, context)
            )
            return F.struct(F.lit(recognizer.kind), start, end, score)

        segment_lengths = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.transform(running(segment_lengths, operator.add), build_span)

    def matches_to_spans(matches: Column) -> Column:
        gaps = F.split(text, recognizer.pattern)
        bindings = F.struct(
            gaps.alias("gaps"),
            matches.alias("matches"),
            _encode_utf32(text).alias("wide"),
        )
        return F.when(
            F.size(matches) > 0, let(bindings, locate_spans).cast(_SPANS_TYPE)
        )

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), matches_to_spans
    )


def _score_match(recognizer: Recognizer, context: Column) -> Column:
    def has_any(words: Sequence[str]) -> Column:
        return context.rlike(rf"(?i)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})").cast(
            "int"
        )

    adjustment = CONTEXT_BOOST * has_any(
        recognizer.context_words
    ) - CONTEXT_PENALTY * has_any(NEGATIVE_CONTEXT_WORDS)
    return F.round(F.least(recognizer.score + adjustment, F.lit(1.0)), 2)


def _redact_spans(text: Column, spans: Column) -> Column:
    def replace_spans(bindings: Column) -> Column:
        sorted_spans = bindings["ordered"]
        utf32_text = bindings["wide"]

        def join_segments(running_max_ends: Column) -> Column:
            def build_segment(span: Column, index: Column) -> Column:
                previous_end = F.coalesce(F.get(running_max_ends, index - 1), F.lit(0))
                placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
                prefix = _substring_utf32(utf32_text, previous_end, span["start"])
                return F.when(
                    span["start"] >= previous_end, F.concat(prefix, placeholder)
                )

            suffix = _substring_utf32(
                utf32_text, F.element_at(running_max_ends, -1), F.length(text)
            )
            return F.concat(
                F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
            )

        return let(running(sorted_spans["end"], F.greatest), join_segments)

    def to_sortable_span(span: Column) -> Column:
        start, end, kind = (span[name].alias(name) for name in ("start", "end", "kind"))
        return F.struct(start, (-span["end"]).alias("longest_first"), end, kind)

    sorted_spans = F.sort_array(F.transform(spans, to_sortable_span))
    return let(
        F.struct(sorted_spans.alias("ordered"), _encode_utf32(text).alias("wide")),
        replace_spans,
    )


def _encode_utf32(text: Column) -> Column:
    # A fixed-width encoding allows constant-time slicing, whereas strings are scanned from the start.
    return F.encode(text, "UTF-32")


def _substring_utf32(utf32_text: Column, start: Column, end: Column) -> Column:
    # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
    byte_slice = F.substr(utf32_text, 4 * start + 1, 4 * (end - start))
    with_bom = F.concat(F.lit(b"\0\0\xfe\xff"), byte_slice)
    return F.decode(with_bom, "UTF-32")
