"""Column expressions that detect direct identifiers (PII and secrets) in text and return their spans."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    flatten,
    forall,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
)

from tablescout.llm.arrays import let, prefix_scan


class Detector(NamedTuple):
    """Detects matches of ``pattern`` that pass ``check``. Texts that fail the cheaper ``hint`` regex are skipped."""

    kind: str
    pattern: str
    hint: str = ""
    check: Callable[[Column], Column] = isnotnull


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0)


def _is_valid_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_valid_card(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (position % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = aggregate(
        transform(reverse(_extract_digits(value)), apply_luhn_weight),
        lit(0),
        lambda acc, x: acc + x,
    )
    return size(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


def _is_valid_phone(value: Column) -> Column:
    return size(_extract_digits(value)).between(10, 15)


# The lookbehinds and possessive quantifiers do not affect matches. They keep the search linear and avoid stack overflows.
EMAIL_DETECTOR = Detector(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "@",
)
IP_DETECTOR = Detector(
    "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", _is_valid_ip
)
CARD_DETECTOR = Detector(
    "card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){13}", _is_valid_card
)
PHONE_DETECTOR = Detector(
    "phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", _is_valid_phone
)
SECRET_DETECTOR = Detector(
    "secret",
    r"""(?<=["'])(?<=(?i:key|password|secret|token)["']?\s?[=:]\s?["'])[\w/+=.-]{8,}+(?=["'])""",
    r"""[=:]\s?["']""",
)
DETECTORS = (
    EMAIL_DETECTOR,
    IP_DETECTOR,
    CARD_DETECTOR,
    PHONE_DETECTOR,
    SECRET_DETECTOR,
)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return (start, end, value) structs for the leftmost non-overlapping matches, in code points with ``end`` exclusive."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_spans(end_offsets: Column) -> Column:
            def build_span(value: Column, i: Column) -> Column:
                end = end_offsets[i + 1]
                return struct(
                    (end - length(value)).alias("start"),
                    end.alias("end"),
                    value.alias("value"),
                )

            return transform(values, build_span)

        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return let(prefix_scan(segment_lengths, lambda acc, x: acc + x), build_spans)

    matches = regexp_extract_all(text, lit(pattern), 0)
    return let(
        matches,
        lambda values: let(
            split(text, pattern), lambda gaps: locate_matches(values, gaps)
        ),
    )


def label_matches(matches: Column, kind: str, order: int) -> Column:
    """Convert match spans to (start, order, end, kind, value) structs, which sort by start and then by ``order``."""

    def label_span(match: Column) -> Column:
        start, end, value = (
            match[name].alias(name) for name in ("start", "end", "value")
        )
        return struct(
            start, lit(order).alias("order"), end, lit(kind).alias("kind"), value
        )

    return transform(matches, label_span)


def find_identifiers(text: Column, detectors: Sequence[Detector] = DETECTORS) -> Column:
    """Return the labelled matches of all detectors. Kinds may overlap, and a match that fails its check is not retried."""

    def run_detector(order: int, detector: Detector) -> Column:
        valid_matches = F.filter(
            find_match_spans(text, detector.pattern),
            lambda match: detector.check(match["value"]),
        )
        return when(
            text.rlike(detector.hint),
            label_matches(valid_matches, detector.kind, order),
        )

    return flatten(
        array_compact(
            array(
                *(
                    run_detector(*indexed_detector)
                    for indexed_detector in enumerate(detectors)
                )
            )
        )
    )
