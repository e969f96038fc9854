import math
from dataclasses import replace

import pytest

from roadlake import Label, Measure, repair_columns
from roadlake.sources.inputs import create_small_df


def test_repair_columns_applies_rules_to_arbitrary_schema(spark):
    rows = [
        (1, "1", math.nan, "red", " mist"),
        (2, "2.9", 1.0, "red", "FOG"),
        (3, "junk", None, None, "hail"),
        (4, "99", 9.0, "blue", None),
    ]
    rules = [
        Measure("lanes", 1, 8, whole=True),
        Measure("toll", high=5, default=0.0),
        Label("light"),
        Label("sky", ("Fog",), respell=True, synonyms={"Mist": "Fog"}, default="Other"),
    ]
    df = create_small_df(
        spark, rows, "k int, lanes string, toll double, light string, sky string"
    )
    assert sorted(repair_columns(df, rules).collect()) == [
        (1, 1, 0.0, "red", "Fog"),
        (2, 2, 1.0, "red", "Fog"),
        (3, 2, 0.0, "red", "Other"),
        (4, 8, 5.0, "blue", "Other"),
    ]
