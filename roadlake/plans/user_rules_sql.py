"""DuckDB SQL equivalents of the jobs driven by user-defined column rules."""

from roadlake.plans.silver_sql import FILTERED_WEATHER
from roadlake.plans.sql_parts import (
    LABELS,
    MEASURES,
    WEATHER_MEASURES,
    clip,
    mode_sql,
    number,
    present,
    query,
    respell,
    union,
)

_REPAIRED_LABELS = ("season", "weather_condition")


def _rule_lookup_sql(rule_field: str, column: str, feed: str = "weather") -> str:
    return f"(SELECT {present(rule_field)} FROM column_rules WHERE rule_column = '{feed}.{column}')"


def _is_allowed_sql(column: str, feed: str = "weather") -> str:
    allowed_sql = _rule_lookup_sql("allowed_labels", column, feed)
    return f"({allowed_sql} IS NULL OR ifnull(list_contains({allowed_sql}, {column}), false))"


_CLIPPED_MEASURE_EXPRS = [
    f"{clip(number(name), _rule_lookup_sql('min_value', name), _rule_lookup_sql('max_value', name))} AS {name}"
    for name in WEATHER_MEASURES
] + [f"nullif({respell(name)}, '') AS {name}" for name in _REPAIRED_LABELS]

_IMPUTED_MEASURE_EXPRS = [
    f"coalesce({name}, {_rule_lookup_sql('fill_number', name)}, (SELECT median({name}) FROM kept)) AS {name}"
    for name in WEATHER_MEASURES
] + [
    f"""
    if({name} IS NOT NULL AND {_is_allowed_sql(name)}, {name},
        coalesce({_rule_lookup_sql("fill_label", name)}, (SELECT {mode_sql(name)} FROM kept))) AS {name}
    """ for name in _REPAIRED_LABELS
]

WEATHER_BY_RULES = query(
    f"SELECT row_seq, {', '.join(_IMPUTED_MEASURE_EXPRS)} FROM kept",
    kept=f"""
        SELECT row_seq, {", ".join(_CLIPPED_MEASURE_EXPRS)}
        FROM raw_weather SEMI JOIN ({FILTERED_WEATHER}) USING (row_seq)
    """,
)

_VERDICTS = union(
    *(f"""
        SELECT '{feed}.{name}' AS rule_column, CASE
            WHEN {present(name)} IS NULL THEN 'missing'
            WHEN {number(name)} IS NULL THEN 'invalid'
            WHEN {number(name)} < {_rule_lookup_sql("min_value", name, feed)} THEN 'below'
            WHEN {number(name)} > {_rule_lookup_sql("max_value", name, feed)} THEN 'above'
            ELSE 'passed' END AS verdict
        FROM raw_{feed}
        """ for feed, names in MEASURES.items() for name in names),
    *(f"""
        SELECT '{feed}.{name}', CASE WHEN {present(name)} IS NULL THEN 'missing'
            WHEN {_is_allowed_sql(name, feed)} THEN 'passed' ELSE 'invalid' END
        FROM raw_{feed}
        """ for feed, names in LABELS.items() for name in names),
)

_KNOWN_RULE_COLUMNS = [
    f"{feed}.{name}" for feed in MEASURES for name in MEASURES[feed] + LABELS[feed]
]

_VERDICT_COUNT_EXPRS = [
    f"if(known, count(*) FILTER (verdict = '{verdict}'), NULL) AS {verdict}_count"
    for verdict in ("missing", "invalid", "below", "above", "passed")
]

RULE_VERDICTS = f"""
    SELECT rule_column, known, {", ".join(_VERDICT_COUNT_EXPRS)}
    FROM (SELECT rule_column, list_contains({_KNOWN_RULE_COLUMNS}, rule_column) AS known FROM column_rules)
    LEFT JOIN ({_VERDICTS}) USING (rule_column)
    GROUP BY rule_column, known
"""
