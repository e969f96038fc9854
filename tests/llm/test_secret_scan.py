"""All credentials in this file are fake test data."""

import hashlib
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from roadlake.llm.queries import secret_spans
from roadlake.llm.secret_scan import RULES, redact_secrets
from roadlake.llm.trigram_queries import MATCH_ALL, AllOf, AnyOf, build_trigram_query
from tests.llm.corpus import (
    documents,
    in_order,
    make_document_rows,
    make_edge_case_rows,
)

HEX = "0123456789abcdef"
ACCESS = "AKIA" + "MADEUP01" * 2
REFERENCE_RULES = [
    ("assign", RULES[0].pattern, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def reference_scan_result(doc_id, text, *_):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(span[2] for span in spans)
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def holds(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        holds(part, text) for part in query.parts
    )


def test_spans_match_full_scan(spark, stored):
    fragments = [
        *"🚦é \n\"'=:_",
        "PassWord",
        "token",
        "api_key",
        "to\u212aen",
        "İ",
        " = ",
        "zzzzzz",
    ]
    fragments += [
        HEX,
        HEX[1:],
        ACCESS,
        ACCESS[:17],
        ACCESS.lower(),
        "secret=",
        "APIKEY:",
    ]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=n % 25)) for n in range(500)]
    rows = (
        make_document_rows([*texts, f"é token={HEX} " * 3000]) + make_edge_case_rows()
    )
    rows += [
        (None, f"passwd: {ACCESS}", None, None),
        (-70, ACCESS, None, None),
        rows[20],
    ]
    result = secret_spans(spark, stored(rows)).collect()
    assert in_order(result) == in_order(reference_scan_result(*row) for row in rows)


def test_assignment_span_starts_at_keyword_and_min_length_applies_to_value(
    spark, stored
):
    rows = make_document_rows([f"é Token = '{HEX}'", "password = " + "z" * 11])
    result = secret_spans(spark, stored(rows)).orderBy("doc_id").collect()
    assert [row.spans for row in result] == ["assign:2:27,hex:11:27", ""]
    assert result[0].base_sha256 == hashlib.sha256(b"assign:2:27,hex:11:27").hexdigest()


def test_trigram_query_contains_required_trigrams():
    assert build_trigram_query("AKIA[A-Z0-9]+") == AllOf(frozenset({"aki", "kia"}))
    assert build_trigram_query(r"\ba[bc]d") == AnyOf(frozenset({"abd", "acd"}))
    assert build_trigram_query("(abc)+.*(xyz)?") == "abc"


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{16,}", "ab", "abc|x", "(abc)*", "a[^b]c", r"\p{L}bc", "[a[b]]cd", "éèê"],
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


@given(st.data())
def test_trigram_query_has_no_false_negatives(data):
    atoms = st.sampled_from(
        ["a", "bC", "def", "[gH]", "[a-c]", "[^a]", ".", r"\d", "(?i:ij)"]
    )
    templates = st.sampled_from(
        ["{}{}", "(?:{}|{})", "({})?{}", "{}(?:{})+", "(?:{}){{2,3}}{}"]
    )
    patterns = st.recursive(
        atoms, lambda p: st.builds(str.format, templates, p, p), max_leaves=6
    )
    pattern = data.draw(patterns)
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII)))
    assert holds(build_trigram_query(pattern), text)


def test_redaction_replaces_only_secrets(spark):
    cases = {
        f'🚦 token = "{HEX}" é': '🚦 token = "[SECRET]" é',
        f"{HEX}{ACCESS} and {HEX}": "[SECRET] and [SECRET]",
        f"\ufeffa {HEX}\ufeffb": "\ufeffa [SECRET]\ufeffb",
        f"Bearer {'z' * 30}, ghp_{'Z' * 36} xoxb-{'z' * 12}": "Bearer [SECRET], [SECRET] [SECRET]",
        "password=short": "password=short",
    }
    redacted_df = redact_secrets(
        documents(spark, make_document_rows(cases) + make_edge_case_rows())
    )
    expected_df = documents(
        spark, make_document_rows(cases.values()) + make_edge_case_rows()
    )
    assert redacted_df.dtypes == expected_df.dtypes
    assert in_order(redacted_df.collect()) == in_order(expected_df.collect())
