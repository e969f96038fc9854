"""DuckDB SQL reference queries for the profiling jobs."""

from roadlake.feeds import FEEDS
from roadlake.plans.sql_parts import (
    LABELS,
    MEASURES,
    PAYLOAD_COLUMNS,
    unpivot_measures_sql,
    present,
    respell,
    strip,
    union,
)


def _value_counts_sql(feed: str, column: str) -> str:
    return f"SELECT {present(column)} AS v, count(*) AS n FROM raw_{feed} GROUP BY 1"


def _section_sql(name: str, counts_query: str, order_by: str, limit: int) -> str:
    return f"""
        SELECT '{name}', (row_number() OVER (ORDER BY {order_by}))::INT AS place, v::VARCHAR, n
        FROM ({counts_query}) QUALIFY place <= {limit}
    """


def _overview_sql(feed: str) -> str:
    return union(
        f"""
        SELECT 'rows' AS section, 1 AS position, NULL::VARCHAR AS value, count(*) AS row_count
        FROM raw_{feed}
        """,
        f"""
        SELECT 'types', cid + 1, name || ':' || replace(lower(type), 'varchar', 'string'), NULL
        FROM pragma_table_info('raw_{feed}')
        """,
        _section_sql("head", f"SELECT row_seq AS v, NULL AS n FROM raw_{feed}", "v", 5),
        _section_sql(
            "top_date_time",
            _value_counts_sql(feed, "date_time"),
            "n DESC, v NULLS LAST",
            10,
        ),
        _section_sql(
            f"top_{feed}_id",
            _value_counts_sql(feed, f"{feed}_id"),
            "n DESC, v NULLS LAST",
            10,
        ),
    )


WEATHER_PROFILE = union(
    _overview_sql("weather"),
    _section_sql(
        "low_humidity", _value_counts_sql("weather", "humidity"), "v NULLS LAST", 5
    ),
    _section_sql(
        "high_humidity",
        _value_counts_sql("weather", "humidity"),
        "v DESC NULLS LAST",
        5,
    ),
)

TRAFFIC_PROFILE = union(
    _overview_sql("traffic"),
    _section_sql(
        "tail_vehicle_count",
        f"{_value_counts_sql('traffic', 'vehicle_count')} ORDER BY v DESC NULLS FIRST LIMIT 5",
        "v NULLS LAST",
        5,
    ),
)

VALUE_COUNTS = union(*(f"""
        SELECT '{feed}' AS feed, '{name}' AS column_name, ifnull({name}, '') AS value,
            count(*) AS row_count, count(*) / (SELECT count(*) FROM raw_{feed}) AS share
        FROM raw_{feed} GROUP BY 3
        """ for feed, columns in LABELS.items() for name in columns))

LABEL_FIXES = union(*(f"""
        SELECT '{feed.name}' AS feed, '{rule.name}' AS column_name, v AS value, suggestion,
            levenshtein(lower({strip("v")}), lower(suggestion))::INT AS edits, n AS row_count
        FROM (
            SELECT *, unnest({list(rule.allowed)}) AS suggestion
            FROM ({_value_counts_sql(feed.name, rule.name)})
            WHERE {respell("v") if rule.respell else "v"} NOT IN {rule.allowed}
        )
        QUALIFY edits <= 1 AND row_number() OVER (PARTITION BY v ORDER BY edits, suggestion) = 1
        """ for feed in FEEDS for rule in feed.labels))

COLUMN_PROFILE = union(
    *(
        f"""
        SELECT * FROM (
            SELECT '{feed}' AS feed, '{name}' AS column_name, count(*) AS row_count,
                count(*) - count({present(name)}) AS missing_count,
                count(DISTINCT {present(name)}) AS distinct_count
            FROM raw_{feed}
        ), (
            SELECT if({name in MEASURES[feed]}, count(value), NULL) AS finite_count,
                min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
            FROM ({unpivot_measures_sql(feed)}) WHERE column_name = '{name}'
        )
        """
        for feed, columns in PAYLOAD_COLUMNS.items()
        for name in (f"{feed}_id", *columns)
    )
)
