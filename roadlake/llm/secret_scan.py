"""Credential detection and redaction using built-in Spark SQL functions.

A trigram index prefilters the documents, so each rule's regex runs only on its candidates. A
rule with no required trigrams, such as a run of hexadecimal digits, scans all documents.
"""

import codecs
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    flatten,
    get,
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

from roadlake.llm.expressions import let, running_sums
from roadlake.llm.trigram_index import build_index, mark_candidates
from roadlake.llm.trigram_queries import build_trigram_query, trigrams_of
from roadlake.operators.columns import evaluate_once

REDACTION_MARKER = "[SECRET]"

_UTF32_BYTES = 4


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regex, which must not match the empty string.

    The secret is the full match or, if ``group`` is set, that capture group, which must end where
    the match ends. Matches whose secret is shorter than ``min_length`` characters are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("bearer", r"Bearer ([A-Za-z0-9._~+/-]{20,}=*)", group=1),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each input row as a ``row`` struct, with the ``spans`` of the secrets in its text.

    A span has ``start`` and exclusive ``end`` offsets in code points, the ``rule`` index and the
    rule's ``kind``. Spans are sorted by start, then rule. Matches of a single rule are leftmost and
    non-overlapping; matches of different rules may overlap. Null text has no spans, and duplicate
    rows are each scanned. Pass a precomputed ``index`` of the same documents to skip building one.

    By default a span covers only the secret. With ``whole_matches`` it covers the full regex
    match, including any prefix such as the variable name in an assignment.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    if index is None:
        index = build_index(docs, set().union(*map(trigrams_of, queries)))
    text = col("row.text")
    spans_per_rule = [
        when(
            col("candidate")[rule_index] & text.rlike(rule.pattern),
            _find_spans(text, rule, rule_index, whole_matches),
        )
        for rule_index, rule in enumerate(rules)
    ]
    spans = sort_array(flatten(array_compact(array(*spans_per_rule))))
    return mark_candidates(docs, index, queries).select(
        "row", evaluate_once(spans).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, marker: str = REDACTION_MARKER
) -> DataFrame:
    """Replace each contiguous run of secrets in ``text`` with ``marker``.

    All rows and columns are preserved, and null texts or texts without secrets are unchanged.
    If an ``n_chars`` column exists, it is updated to the length of the redacted text.
    """
    row = col("row")
    has_secret = size("spans") > 0
    redacted_text = when(has_secret, _redact_spans(row["text"], col("spans"), marker))
    updated_row = row.withField("text", coalesce("redacted", row["text"]))
    if "n_chars" in docs.columns:
        length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", coalesce(length, row["n_chars"]))
    scanned = find_secrets(docs, rules).withColumn(
        "redacted", evaluate_once(redacted_text)
    )
    return scanned.select(updated_row.alias("row")).select("row.*")


def _find_spans(
    text: Column, rule: SecretRule, rule_index: int, whole_matches: bool
) -> Column:
    """Return the spans in ``text`` that match one rule.

    Gaps and matches alternate, so the cumulative sum of their lengths gives each match's end offset.
    """

    def group_lengths(group: int) -> Column:
        captures = regexp_extract_all(text, lit(rule.pattern), group)
        return transform(captures, lambda capture: F.length(capture))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + match["whole"]
        )
        return zip_with(matches, let(offset_deltas, running_sums), build_span)

    def build_span(match: Column, end: Column) -> Column:
        span = struct(
            (end - match["whole" if whole_matches else "secret"]).alias("start"),
            lit(rule_index).alias("rule"),
            lit(rule.kind).alias("kind"),
            end.alias("end"),
        )
        return when(match["secret"] >= rule.min_length, span)

    matches = zip_with(
        group_lengths(0),
        group_lengths(rule.group),
        lambda a, b: struct(a.alias("whole"), b.alias("secret")),
    )
    return array_compact(let(matches, locate_matches))


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """Return the text segments outside all spans, joined by ``marker``."""

    def boundary_events(field: str, delta: int) -> Column:
        def to_event(span: Column) -> Column:
            return struct(span[field].alias("at"), lit(delta).alias("change"))

        return transform(spans, to_event)

    def join_segments(events: Column, utf32_text: Column) -> Column:
        def slice_text(start: Column, stop: Column) -> Column:
            segment_bytes = substring(
                utf32_text, start * _UTF32_BYTES + 1, (stop - start) * _UTF32_BYTES
            )
            return decode(concat(lit(codecs.BOM_UTF32_BE), segment_bytes), "UTF-32")

        def segment_after_event(depth: Column, i: Column) -> Column:
            stop = coalesce(get(events, i + 1)["at"], octet_length(text))
            return when(depth == 0, slice_text(events[i]["at"], stop))

        remaining_segments = transform(
            running_sums(events["change"]), segment_after_event
        )
        return concat_ws(
            marker, slice_text(lit(0), events[0]["at"]), remaining_segments
        )

    # Start events sort before end events at the same offset, so adjacent secrets merge. UTF-32 is
    # fixed-width, so slicing a segment does not scan the text from the beginning.
    events = sort_array(concat(boundary_events("start", -1), boundary_events("end", 1)))
    return let(
        events,
        lambda e: let(encode(text, "UTF-32"), lambda utf32: join_segments(e, utf32)),
    )
