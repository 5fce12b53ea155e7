"""Detect and redact secrets in text using only built-in Spark functions.

Three regex patterns match the common secret formats. Keys in any other format are detected with
statistical randomness tests. Texts are never shuffled: a first pass computes the test thresholds
and a second pass finds the spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from pointsmith.llm.corpus import text_or_empty
from pointsmith.llm.expressions import let, running_totals
from pointsmith.llm.randomness import looks_random, compute_rejection_levels


class SecretPattern(NamedTuple):
    """A regex whose capture ``group`` is a secret if it has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int
    shortest: int


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}", group=0, shortest=20),
    SecretPattern("hex", "[0-9a-f]{24,}", group=0, shortest=24),
)
GENERIC_KEY_PATTERN = SecretPattern(
    "random", "[A-Za-z0-9+/_-]{20,}", group=0, shortest=20
)
# No encoding uses both separator sets, so a key inside a run that mixes them uses at most one.
_SEPARATORS = ("+/", "_-")

PLACEHOLDER = "[REDACTED]"


def find_secrets(
    docs: DataFrame,
    *,
    text: str = "text",
    false_discovery_rate: float = 0.01,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the spans found in each full text, sorted by start and kind.

    A span has a ``kind`` (assign, access, hex or random, in sort order), a ``start`` and an
    exclusive ``end`` in code points, and a ``first_byte`` offset. Spans of the same kind never
    overlap; spans of different kinds may, and all are returned. A long token is classified as
    random unless the randomness tests reject it, at the given ``false_discovery_rate`` among all
    tokens of similar length in ``docs``. A run that mixes ``+/`` with ``-_``, as in a URL, is not a
    valid encoding. Its long substrings that are valid are tested as separate tokens, and the
    random ones are merged into one span where they overlap or are adjacent.

    The span of an assignment covers its value. With ``whole_matches`` it starts at the name.

    A null or empty text has no spans. Each input row, including duplicates, produces one output
    row. Other columns are preserved, but an existing ``secrets`` column is replaced.
    """
    text_col = text_or_empty(text)
    runs = docs.select(
        explode(regexp_extract_all(text_col, lit(GENERIC_KEY_PATTERN.pattern), 0))
    )
    run = col("col")
    tokens = runs.select(
        explode(coalesce(_split_on_mixed_separators(run).secret, array(run)))
    )
    rejection_levels = compute_rejection_levels(tokens, "col", false_discovery_rate)

    def find_all_spans(body: Column) -> Column:
        known_spans = (
            _find_match_spans(body, rule, order, whole_matches)
            for order, rule in enumerate(KNOWN_PATTERNS)
        )
        candidates = flatten(
            transform(
                _find_match_spans(body, GENERIC_KEY_PATTERN), _extract_token_spans
            )
        )
        random_spans = F.filter(
            candidates, lambda token: looks_random(token.secret, rejection_levels)
        )
        sorted_spans = sort_array(
            concat(*known_spans, let(sort_array(random_spans), _merged))
        )
        return transform(sorted_spans, lambda span: span.dropFields("order", "secret"))

    return docs.withColumn("secrets", let(text_col, find_all_spans))


def redact_secrets(
    docs: DataFrame,
    *,
    text: str = "text",
    placeholder: str = PLACEHOLDER,
    **options: float,
) -> DataFrame:
    """Replace the spans detected by :func:`find_secrets` with ``placeholder``.

    Overlapping or adjacent spans share one placeholder. Rows and columns are preserved, and texts
    without a secret, including nulls, are unchanged.
    """
    nested_df = docs.select(struct("*").alias("row"), col(text).alias("body"))
    scanned_df = find_secrets(nested_df, text="body", **options)
    redacted = _redact_spans(text_or_empty("body"), col("secrets"), placeholder)
    cleaned = when(size("secrets") > 0, redacted).otherwise(col("body"))
    return scanned_df.select(
        *(
            (cleaned if name == text else col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def filter_spans_by_kind(spans: Column, kinds: Iterable[str]) -> Column:
    return F.filter(spans, lambda span: span.kind.isin(list(kinds)))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(entries, ",")


def _split_on_mixed_separators(run: Column) -> Column:
    """Return the maximal spans that use at most one separator set, or null if the run is unmixed."""

    def find_segments(separators: str) -> Column:
        pattern = f"[A-Za-z0-9{separators}]{{{GENERIC_KEY_PATTERN.shortest},}}"
        spans = _find_match_spans(run, GENERIC_KEY_PATTERN._replace(pattern=pattern))
        return (
            F.filter(spans, lambda s: s.secret.rlike(f"[{separators}]"))
            if separators
            else spans
        )

    has_standard, has_url_safe = (
        run.rlike(f"[{separators}]") for separators in _SEPARATORS
    )
    return when(
        has_standard & has_url_safe, concat(*map(find_segments, ("", *_SEPARATORS)))
    )


def _extract_token_spans(run: Column) -> Column:
    """Return the span of a run, or the spans of its segments, with offsets into the full text."""

    def to_absolute_offsets(segment: Column) -> Column:
        return (
            segment.withField("start", run.start + segment.start)
            .withField("end", run.start + segment.end)
            .withField("first_byte", run.first_byte + segment.first_byte)
        )

    return coalesce(
        transform(_split_on_mixed_separators(run.secret), to_absolute_offsets),
        array(run),
    )


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""

    def merge_spans(ends: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            return coalesce(get(spans, i).start > get(ends, i - 1), lit(True))

        first_spans = F.filter(spans, lambda _, i: has_gap_before(i))
        merged_ends = F.filter(ends, lambda _, i: has_gap_before(i + 1))
        return zip_with(
            first_spans, merged_ends, lambda span, end: span.withField("end", end)
        )

    return let(sort_array(spans.end), merge_spans)


def _find_match_spans(
    text: Column,
    rule: SecretPattern,
    order: int = len(KNOWN_PATTERNS),
    whole_matches: bool = False,
) -> Column:
    """Return the spans of the secrets that match ``rule``.

    Spark has no function that returns all match offsets, so they are computed from the cumulative
    lengths of the matches and the gaps between them.
    """

    def add_end_offsets(matches: Column) -> Column:
        def compute_ends(length_fn: Callable[[Column], Column]) -> Column:
            return running_totals(
                transform(matches, lambda m: length_fn(m.gap) + length_fn(m.whole))
            )

        return arrays_zip(
            matches.secret.alias("secret"),
            (matches.whole if whole_matches else matches.secret).alias("covered"),
            compute_ends(length).alias("end"),
            compute_ends(octet_length).alias("end_byte"),
        )

    def to_span(match: Column) -> Column:
        return struct(
            (match.end - length(match.covered)).alias("start"),
            lit(order).alias("order"),
            match.end.alias("end"),
            lit(rule.kind).alias("kind"),
            (match.end_byte - length(match.covered)).alias("first_byte"),
            match.secret.alias("secret"),
        )

    parts = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        regexp_extract_all(text, lit(rule.pattern), 0).alias("whole"),
        regexp_extract_all(text, lit(rule.pattern), rule.group).alias("secret"),
    )
    all_matches = let(
        F.filter(parts, lambda part: part.whole.isNotNull()), add_end_offsets
    )
    valid_matches = F.filter(all_matches, lambda m: length(m.secret) >= rule.shortest)
    return when(text.rlike(rule.pattern), transform(valid_matches, to_span)).otherwise(
        array()
    )


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each group of overlapping or adjacent spans with ``placeholder``.

    Starts and ends are sorted independently, so text is kept wherever a start is greater than the
    previous end.
    """
    starts = spans.first_byte
    ends = sort_array(
        transform(spans, lambda span: span.first_byte + span.end - span.start)
    )

    def extract_clean_segments(data: Column) -> Column:
        gaps = arrays_zip(
            array_prepend(ends, 0).alias("first"),
            array_append(starts, length(data)).alias("end"),
        )
        valid_gaps = F.filter(
            gaps, lambda gap, i: (gap.end > gap.first) | (i % size(spans) == 0)
        )
        return transform(
            valid_gaps,
            lambda gap: substring(data, gap.first + 1, gap.end - gap.first).cast(
                "string"
            ),
        )

    return array_join(let(text.cast("binary"), extract_clean_segments), placeholder)
