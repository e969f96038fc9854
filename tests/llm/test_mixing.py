from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count
from roadlake.llm.pivotal import pivotal_sample
from roadlake.llm.queries import source_mix
from roadlake.sources.inputs import create_small_df
from tests.llm.corpus import (
    documents,
    in_order,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[rank % 3] for rank, name in enumerate(names)}
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        shares = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return shares | capped
        capped |= newly_capped


def test_sources_meet_their_capped_targets_within_half_a_document(spark, stored):
    sources = ["a", "B", "é", "🚦", "\uffff", "src10", "src2", "src2", "src2", None]
    rows = [
        (n, generate_text(n, 20 + n % 300), "en", sources[n % 10]) for n in range(900)
    ]
    rows += [*make_edge_case_rows(), (999, "", "en", "only empty")]
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    result = source_mix(spark, stored(rows)).collect()
    assert in_order(row[:3] for row in result) == in_order(
        (doc_id, len(split_words(text)), sizes[source])
        for doc_id, text, _, source in rows
    )
    for row in result:
        assert row.taken in (0, row.size, 2 * row.size)
        rows_by_source[row.source].append(row)
    for source, target in reference_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_pivotal_sample_preserves_inclusion_probabilities_and_totals_in_deep_tree(
    spark,
):
    units_df = spark.range(12_000).selectExpr(
        "id AS unit",
        "double(1 + id % 2 * 9) AS size",
        "size * (0.1 + id % 3 * 0.35) AS mass",
        "id div 6000 AS pool",
        "6000 AS pool_units",
    )
    sampled_df = pivotal_sample(units_df, fan_in=20).join(units_df, "unit")
    is_chosen = col("chosen").cast("int")
    inclusion_rates = (
        sampled_df.groupBy("size", "mass").agg(avg(is_chosen), count("*")).collect()
    )
    assert len(inclusion_rates) == 6
    assert all(
        abs(rate - mass / size) < 0.04 and n == 2000
        for size, mass, rate, n in inclusion_rates
    )
    errors = (
        sampled_df.groupBy("pool")
        .agg(F.sum(is_chosen * col("size") - col("mass")))
        .collect()
    )
    assert all(abs(error) <= 5.001 for _, error in errors)
