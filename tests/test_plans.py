"""Test the physical plan properties that determine whether a job scales."""

import re

from roadlake import TRAFFIC
from roadlake.operators.sequences import add_running_totals
from roadlake.plans.profiles import column_profile
from roadlake.plans.traffic import classify_congestion
from roadlake.plans.uploads import clean_traffic_uploads, read_traffic_uploads
from roadlake.sources.inputs import read_feed


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_uploaded_lines_are_deduplicated_without_a_sort(spark, awkward_dir, capsys):
    assert "Sort" not in get_query_plan(
        clean_traffic_uploads(spark, awkward_dir), capsys
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, awkward_dir, capsys):
    pruned_schema_prefix = "struct<row_seq:bigint,vehicle_count:bigint,avg_speed_kmh:double,congestion_level:"
    assert f"{pruned_schema_prefix}string>" in get_query_plan(
        classify_congestion(spark, awkward_dir), capsys
    )
    assert "EqualTo(feed,traffic)" in get_query_plan(
        read_traffic_uploads(spark, awkward_dir), capsys
    )


def test_column_profile_reads_one_column_per_scan(spark, awkward_dir, capsys):
    plan = get_query_plan(column_profile(spark, awkward_dir), capsys)
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(read_schemas) == 21 and not any("," in schema for schema in read_schemas)


def test_running_totals_do_not_broadcast(spark, awkward_dir, capsys):
    traffic_df = read_feed(spark, awkward_dir, TRAFFIC)
    totals_df = add_running_totals(traffic_df, ["area"], "row_seq", ["avg_speed_kmh"])
    assert "Broadcast" not in get_query_plan(totals_df, capsys)
