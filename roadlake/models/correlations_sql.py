"""DuckDB SQL implementation of the weather and traffic correlations."""

from roadlake.plans.enrichment import TRAFFIC_FLOW_MEASURES, HOURLY_MEASURES
from roadlake.plans.enrichment_sql import TRAFFIC_WITH_HOURLY_WEATHER
from roadlake.plans.sql_parts import query, union

WEATHER_TRAFFIC_CORRELATIONS = query(
    union(*(f"""
            SELECT area, '{w}' AS weather_measure, '{t}' AS traffic_measure,
                count({w} + {t}) AS readings,
                if(regr_sxx({w}, {t}) > 1e-18 AND regr_syy({w}, {t}) > 1e-18, corr({w}, {t}), NULL)
                    AS correlation
            FROM matched GROUP BY area
            """ for w in HOURLY_MEASURES for t in TRAFFIC_FLOW_MEASURES)),
    matched=TRAFFIC_WITH_HOURLY_WEATHER,
)
