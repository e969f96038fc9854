"""Test distributed operators against brute-force results."""

import math
import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import collect_list

from roadlake.operators.components import connected_components
from roadlake.operators.frequencies import extreme_values, tail_values, top_values
from roadlake.operators.sequences import add_preceding_max, add_running_totals
from roadlake.sources.inputs import create_small_df


def test_rankings_sort_nulls_last(spark):
    df = create_small_df(
        spark, [(x,) for x in [None, None, 10, 10, 9, 9, 100]], "x int"
    )

    def collect_values(ranked_df):
        return [row.value for row in ranked_df.orderBy("position").collect()]

    assert collect_values(top_values(df, "x", 3)) == [9, 10, None]
    assert collect_values(extreme_values(df, "x")) == [9, 10, 100, None]
    assert collect_values(extreme_values(df, "x", highest=True)) == [100, 10, 9, None]
    assert collect_values(tail_values(df, "x", 2)) == [100, None]


def test_cumulative_aggregates_span_range_boundaries(spark):
    rng = random.Random(3)
    sort_keys = sorted([*rng.sample(range(-500, 500), 300), *range(2**62, 2**62 + 50)])
    values = [rng.randrange(n + 50) for n in range(len(sort_keys))]
    rows = [("a", sort_key, value) for sort_key, value in zip(sort_keys, values)]
    df = create_small_df(
        spark, rng.sample(rows, len(rows)), "g string, place bigint, x bigint"
    )

    preceding_max_rows = (
        add_preceding_max(df, "place", "x", "peak").orderBy("place").collect()
    )
    assert [row.peak for row in preceding_max_rows] == [
        None,
        *accumulate(values[:-1], max),
    ]
    running_total_rows = (
        add_running_totals(df, ["g"], "place", ["x"]).orderBy("place").collect()
    )
    assert [row.x_so_far for row in running_total_rows] == list(accumulate(values))
    assert {row.x_total for row in running_total_rows} == {sum(values)}


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_edges = [(n, n + 1) for n in range(300)]
    star_edges = [(2000, n) for n in range(1800, 2000)]
    cycle_edges = [(5000, 5001), (5001, 5002), (5002, 5000), (5000, 5001)]
    ignored_edges = [(7, None), (9000, 9000)]
    edges_df = create_small_df(
        spark,
        [*path_edges, *star_edges, *cycle_edges, *ignored_edges],
        "node int, other int",
    )
    components_df = (
        connected_components(edges_df).groupBy("component").agg(collect_list("node"))
    )
    expected = [list(range(301)), list(range(1800, 2001)), [5000, 5001, 5002]]
    assert sorted(sorted(nodes) for _, nodes in components_df.collect()) == expected
