"""DuckDB SQL equivalents of the closed-form ``preprocessing`` plans, run against the source tables."""

from airloom.domain import DAILY_MEASURES, OUTCOMES, WEATHER_MEASURES
from airloom.functions.dates import MONTHS, WEEKDAYS
from airloom.plans.panel_sql import WEATHER_PANEL
from airloom.plans.splits_sql import COMMUNE_SIDES, SIDED_READINGS
from airloom.plans.weather_sql import DISTINCT_WEATHER

_IN_TRAINING = "FILTER (side = 'train') OVER ()"

_Z_SCORES = ", ".join(
    f"({m} - avg({m}) {_IN_TRAINING}) / coalesce(nullif(stddev_pop({m}) {_IN_TRAINING}, 0), 1) AS z_{m}"
    for m in WEATHER_MEASURES
)

STANDARDIZE_WEATHER = f"""
SELECT insee, obs_date, {_Z_SCORES} FROM ({DISTINCT_WEATHER}) LEFT JOIN ({COMMUNE_SIDES}) ON insee = ninsee
"""

MEDIAN_IMPUTE_FLAGS = f"""
SELECT ninsee, obs_date, side,
    {", ".join(f"coalesce(p.{m}, median(p.{m}) {_IN_TRAINING}) AS {m}" for m in DAILY_MEASURES)},
    {", ".join(f"(p.{m} IS NULL)::INT AS {m}_was_na" for m in DAILY_MEASURES)}
FROM ({WEATHER_PANEL}) p JOIN ({COMMUNE_SIDES}) USING (ninsee)
"""

RARE_VALUE_REPLACE = f"""
WITH judged AS (
    SELECT *, value IS NOT NULL AND count(*) OVER (PARTITION BY side, outcome, value) >= CASE side || ' ' || outcome
        WHEN 'train o3' THEN 1 WHEN 'test o3' THEN 8 WHEN 'test pm10' THEN 7 ELSE 11 END AS is_common
    FROM ({SIDED_READINGS}) UNPIVOT INCLUDE NULLS (value FOR outcome IN (no2, o3, pm10))
), tamed AS (
    SELECT *, IF(is_common, value, median(value) FILTER (is_common) OVER (PARTITION BY side, outcome)) AS kept
    FROM judged
)
SELECT ninsee, obs_date, side, {", ".join(f"max(kept) FILTER (outcome = '{o}') AS {o}" for o in OUTCOMES)},
    (count(*) FILTER (NOT is_common))::INT AS n_replaced
FROM tamed GROUP BY ninsee, obs_date, side
"""

TARGET_ENCODING_TABLE = f"""
WITH labelled AS (
    SELECT *, avg(y) OVER (PARTITION BY target) AS mean, var_pop(y) OVER (PARTITION BY target) AS variance
    FROM ({SIDED_READINGS}) UNPIVOT (y FOR target IN (no2, o3, pm10)) WHERE side = 'train'
), categorised AS (
    SELECT target, y, mean, variance, 'ninsee' AS feature, ninsee AS category FROM labelled
    UNION ALL
    SELECT target, y, mean, variance, 'is_' || name,
        IF(name IN (lower(dayname(obs_date)), lower(monthname(obs_date))), '1', '0')
    FROM (SELECT *, unnest({list(WEEKDAYS + MONTHS)}) AS name FROM labelled)
), weighed AS (
    SELECT target, feature, category, count(*) AS n_rows, avg(y) AS own, max(mean) AS overall,
        coalesce(n_rows * max(variance) / nullif(n_rows * max(variance) + var_pop(y), 0), 0) AS k
    FROM categorised GROUP BY target, feature, category
)
SELECT target, feature, category, n_rows, k * own + (1 - k) * overall AS encoded FROM weighed
"""
