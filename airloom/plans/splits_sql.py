"""DuckDB SQL equivalents of the non-random ``splits`` plans, run against the source tables."""

from airloom.plans.readings_sql import READINGS_CLEAN

COMMUNE_SIDES = """
SELECT commune AS ninsee, IF(bool_and(side = 'train'), 'train', 'test') AS side FROM split_lists GROUP BY commune
"""

SIDED_READINGS = (
    f"SELECT * FROM ({READINGS_CLEAN}) JOIN ({COMMUNE_SIDES}) USING (ninsee)"
)

SPLIT_APPLY = f"""
SELECT ninsee, obs_date, side, no2, o3, pm10 FROM ({COMMUNE_SIDES}) LEFT JOIN ({READINGS_CLEAN}) USING (ninsee)
"""

SPLIT_AUDIT = f"""
WITH monitored AS (
    SELECT ninsee, count(*) AS n_days FROM ({READINGS_CLEAN}) GROUP BY ninsee
), found (ninsee, problem) AS (
    SELECT commune, 'both_sides' FROM split_lists GROUP BY commune HAVING count(DISTINCT side) > 1
    UNION SELECT commune, 'repeated' FROM split_lists GROUP BY commune, side HAVING count(*) > 1
    UNION SELECT commune, 'no_data' FROM split_lists WHERE commune NOT IN (SELECT ninsee FROM monitored)
    UNION SELECT ninsee, 'unlisted' FROM monitored WHERE ninsee NOT IN (SELECT commune FROM split_lists)
)
SELECT ninsee, problem, coalesce(n_days, 0) AS n_days FROM found LEFT JOIN monitored USING (ninsee)
"""

POSITIONAL_HOLDOUT = f"""
SELECT ninsee, obs_date, row_number() OVER (ORDER BY ninsee, obs_date) AS row_no,
    IF(row_no <= 9 * count(*) OVER () // 10, 'fit', 'holdout') AS subset
FROM ({SIDED_READINGS}) WHERE side = 'train'
"""
