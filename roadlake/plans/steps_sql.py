"""DuckDB reference SQL for the individual cleaning steps."""

from roadlake.feeds import TRAFFIC, WEATHER
from roadlake.plans.refresh_sql import BRONZE_WEATHER
from roadlake.plans.silver_sql import deduplicate_sql
from roadlake.plans.sql_parts import (
    LABELS,
    PAYLOAD_COLUMNS,
    clip,
    mode_sql,
    number,
    query,
    respell,
    season,
    time,
    union,
)
from roadlake.plans.steps import SYNONYMS
from roadlake.rules import Label, Measure


def _parse_measure_sql(rule: Measure) -> str:
    clipped = clip(number(rule.name), rule.low, rule.high)
    value = f"coalesce({clipped}, {rule.default or f'median({clipped}) OVER ()'})"
    return (
        f"trunc({value})::BIGINT AS {rule.name}"
        if rule.whole
        else f"{value} AS {rule.name}"
    )


def _repair_label_sql(rule: Label) -> str:
    mode_subquery = f"(SELECT {mode_sql(rule.name)} FROM respelt)"
    return f"if({rule.name} IN {rule.allowed}, {rule.name}, {mode_subquery}) AS {rule.name}"


DISTINCT_WEATHER = deduplicate_sql(f"({BRONZE_WEATHER})", PAYLOAD_COLUMNS["weather"])

PARSED_TIMES = f"""
    SELECT row_seq, t AS reading_time, strftime(t, '%Y-%m-%d %H:%M:%S') AS canonical_text,
        date_trunc('hour', t) AS hour_start, t::DATE::TIMESTAMP AS day_start,
        {season("t")} AS season
    FROM (SELECT row_seq, {time()} AS t FROM raw_traffic)
"""

LEGACY_NUMBERS = f"""
    SELECT row_seq, {", ".join(map(_parse_measure_sql, WEATHER.measures))}
    FROM (SELECT *, NULL::DOUBLE AS air_pressure_hpa FROM legacy_weather)
"""

REPAIRED_LABELS = query(
    f"SELECT row_seq, {', '.join(map(_repair_label_sql, TRAFFIC.labels))} FROM respelt",
    respelt=f"""
        SELECT row_seq,
            {", ".join(f"nullif({respell(r.name)}, '') AS {r.name}" for r in TRAFFIC.labels)}
        FROM raw_traffic
    """,
)


def _replace_synonyms_sql(feed: str) -> str:
    def map_synonym_sql(name: str) -> str:
        cases = " ".join(
            f"WHEN '{old}' THEN '{new}'" for old, new in SYNONYMS[name].items()
        )
        return f"CASE {respell(f'sent.{name}')} {cases} END"

    exprs = (
        (
            f"ifnull({map_synonym_sql(name)}, sent.{name})"
            if name in LABELS[feed]
            else "NULL::VARCHAR"
        )
        for name in SYNONYMS
    )
    select_list = ", ".join(
        f"{expr} AS {name}" for expr, name in zip(exprs, SYNONYMS, strict=True)
    )
    return f"""
        SELECT '{feed}' AS feed, row_seq, {select_list},
            list_count([{", ".join(map(map_synonym_sql, LABELS[feed]))}])::INTEGER AS replaced_count
        FROM raw_{feed} sent
    """


LABELS_WITH_SYNONYMS = union(*map(_replace_synonyms_sql, LABELS))
