"""Detect and redact credentials using only built-in Spark functions, without a shuffle.

Known formats are matched by regex. In addition, every long run of a single character class is a
candidate: a sliding window updates its character counts incrementally, and the run is flagged as a secret
if any window's Shannon entropy reaches the threshold for that class and no allow-list entry matches.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.llm.expressions import let, array_scan

ENTROPY = "entropy"


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose capture ``group`` holds a secret of at least ``min_length`` characters.

    Matches are leftmost and non-overlapping.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule that flags a run of ``characters`` if any ``window`` of them reaches ``min_bits`` per character."""

    characters: str
    window: int
    min_bits: float

    def __post_init__(self):
        if not 0 < self.window < 256:
            raise ValueError("A window has from 1 to 255 characters")

    @property
    def regex(self) -> str:
        char_class = f"[{re.escape(self.characters)}]"
        return f"(?<!{char_class}){char_class}{{{self.window},}}"


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)
# The thresholds are about two standard deviations below the mean entropy of a random window.
CLASSES = (
    CharacterClass(string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(string.ascii_uppercase + string.digits, window=20, min_bits=3.5),
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-", window=20, min_bits=3.75
    ),
)
ALLOW_LIST = (
    # Plain numbers.
    r"^[0-9+/_-]*$",
    # Words and identifiers: no digits and no irregular case changes.
    r"^(?!.*(?:[0-9]|[a-z][A-Z]{2}[a-z]|[A-Z][a-z][A-Z]))",
    # Paths and slugs.
    r"(?:^|[/_-])[a-z]{3,}[/_-][a-z]{3,}(?:[/_-]|$)",
    # UUIDs and integrity checksums, which are public.
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(?:256|384|512)-",
    # Alphabets and placeholders in documentation.
    r"(?i)abcdefgh|01234567|example|placeholder|xxxxxx",
)


@dataclass(frozen=True)
class SecretRules:
    """Secret detection rules. The ``allow_list`` of Java regexes applies to entropy candidates, never ``patterns``."""

    patterns: Sequence[SecretPattern] = PATTERNS
    classes: Sequence[CharacterClass] = CLASSES
    allow_list: Sequence[str] = ALLOW_LIST


def scan_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Return each document's ``doc_id`` and the :func:`secret_spans` of its text as ``spans``.

    Produces one row per input row, including duplicates and null IDs. Null and empty texts have no spans.
    Other columns are ignored. Texts are never truncated, and an empty input produces an empty result.
    """
    # A generator (explode) prevents downstream projections and filters from re-evaluating the scan.
    return docs.select(
        "doc_id", F.explode(F.array(secret_spans(F.col("text"), rules))).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, rules: SecretRules = SecretRules(), mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, preserving all rows and columns.

    Overlapping secrets share one mask, and the key name in an assignment is preserved. Null text stays null.
    """
    text = F.col("text")
    masked = let(
        secret_spans(text, rules),
        lambda spans: F.when(
            F.size(spans) > 0, _mask_spans(text, spans, mask)
        ).otherwise(text),
    )
    return docs.withColumn("text", masked)


def secret_spans(text: Column, rules: SecretRules = SecretRules()) -> Column:
    """Return the detected secrets as an array of ``kind``, ``start``, ``end`` and ``secret_start`` structs.

    Offsets are zero-based code point positions, end-exclusive. Spans are sorted by start, then by pattern
    order, with ``entropy`` spans last. Spans of different kinds may overlap.
    """
    text = F.coalesce(text, F.lit(""))
    span_arrays = [
        _find_pattern_spans(text, pattern, rank)
        for rank, pattern in enumerate(rules.patterns)
    ]
    span_arrays += [
        _find_entropy_spans(text, char_class, rules.allow_list, len(rules.patterns))
        for char_class in rules.classes
    ]
    sorted_spans = F.sort_array(F.concat(*span_arrays))
    distinct_spans = let(
        sorted_spans,
        lambda spans: F.filter(
            spans, lambda span, i: ~span.eqNullSafe(F.get(spans, i - 1))
        ),
    )
    return F.transform(distinct_spans, lambda span: span.dropFields("rank"))


def max_window_entropy(
    candidate: Column, char_class: CharacterClass, enough: float = math.inf
) -> Column:
    """Return the maximum sliding-window entropy of ``candidate``, in bits per character.

    The candidate must be at least one window long. The search stops early at the first window whose
    entropy reaches ``enough``.

    For counts ``c`` in a window of width ``w``, the entropy is ``log2(w) - sum(c * log2(c)) / w``. Each step
    updates only two counts, and the sum is a fixed-point integer to avoid rounding drift. The counts are
    stored as the code points of a string, so one can be updated without iterating over the rest in a lambda.
    """
    scale, width = 1 << 40, char_class.window
    terms = [
        round(count * math.log2(count) * scale) if count else 0
        for count in range(width + 2)
    ]
    deltas = F.array(
        *(
            F.lit(next_term - term).cast("bigint")
            for term, next_term in zip(terms, terms[1:])
        )
    )

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def to_entropy(total: Column) -> Column:
        return math.log2(width) - total / (scale * width)

    def find_min_total(codes: Column) -> Column:
        def advance_window(state: Column, i: Column) -> Column:
            counts = state["counts"]
            incoming = codes[i]
            outgoing = F.get(codes, i - width)
            n_outgoing = F.ascii(F.substring(counts, outgoing, 1)) - 1
            n_incoming = F.ascii(
                F.substring(counts, incoming, 1)
            ) - incoming.eqNullSafe(outgoing).cast("int")
            is_full = i >= width
            total = (
                state["total"]
                - F.when(is_full, deltas[n_outgoing]).otherwise(0)
                + deltas[n_incoming]
            )
            remaining_counts = F.when(
                is_full, F.overlay(counts, F.char(n_outgoing), outgoing, 1)
            ).otherwise(counts)
            next_state = build_state(
                F.overlay(remaining_counts, F.char(n_incoming + 1), incoming, 1),
                total,
                F.when(is_full, F.least(state["least"], total)).otherwise(total),
            )
            return F.when(
                is_full & (to_entropy(state["least"]) >= enough), state
            ).otherwise(next_state)

        zero = F.lit(0).cast("bigint")
        initial_state = build_state(
            F.lit("\0" * len(char_class.characters)), zero, zero
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(codes) - 1), initial_state, advance_window
        )["least"]

    codes = F.transform(
        F.split(candidate, ""),
        lambda character: F.instr(F.lit(char_class.characters), character),
    )
    return to_entropy(let(codes, find_min_total))


def _find_pattern_spans(text: Column, pattern: SecretPattern, rank: int) -> Column:
    def to_span(match: Column) -> Column:
        secret = F.regexp_extract(match["value"], pattern.regex, pattern.group)
        return _build_span(match, pattern.kind, rank, match["end"] - F.length(secret))

    spans = F.transform(_find_matches(text, pattern.regex), to_span)
    return F.filter(
        spans, lambda span: span["end"] - span["secret_start"] >= pattern.min_length
    )


def _find_entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str], rank: int
) -> Column:
    allow_regex = "|".join(f"(?:{entry})" for entry in allow_list) or "(?!)"

    def is_secret(match: Column) -> Column:
        entropy = max_window_entropy(
            match["value"], char_class, enough=char_class.min_bits
        )
        return ~match["value"].rlike(allow_regex) & (entropy >= char_class.min_bits)

    secrets = F.filter(_find_matches(text, char_class.regex), is_secret)
    return F.transform(
        secrets, lambda match: _build_span(match, ENTROPY, rank, match["start"])
    )


def _build_span(match: Column, kind: str, rank: int, secret_start: Column) -> Column:
    return F.struct(
        match["start"].alias("start"),
        F.lit(rank).alias("rank"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        secret_start.alias("secret_start"),
    )


def _find_matches(text: Column, regex: str) -> Column:
    """Return each match's ``value``, ``start`` and ``end``, using a cumulative sum of match and gap lengths."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, regex), 1, F.size(values))
        lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = F.slice(
            array_scan(lengths, F.lit(0), lambda acc, length: acc + length),
            2,
            F.size(values),
        )
        return F.zip_with(
            values,
            F.when(F.size(values) > 0, ends).otherwise(F.array()),
            lambda value, end: F.struct(
                value.alias("value"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(regex), 0), add_offsets)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    def build_masked_text(secrets: Column) -> Column:
        def join_segments(context: Column) -> Column:
            characters = context["characters"]
            max_ends = context["reach"]

            def get_preceding_text(secret: Column, i: Column) -> Column:
                gap = secret["start"] - max_ends[i]
                return F.when(
                    (i == 0) | (gap > 0),
                    F.array_join(F.slice(characters, max_ends[i] + 1, gap), ""),
                )

            suffix = F.substr(text, F.element_at(max_ends, -1) + 1)
            return F.array_join(
                F.array_append(F.transform(secrets, get_preceding_text), suffix), mask
            )

        max_ends = array_scan(secrets["end"], F.lit(0), F.greatest)
        return let(
            F.struct(F.split(text, "").alias("characters"), max_ends.alias("reach")),
            join_segments,
        )

    secrets = F.transform(
        spans,
        lambda span: F.struct(
            span["secret_start"].alias("start"), span["end"].alias("end")
        ),
    )
    return let(F.sort_array(secrets), build_masked_text)
