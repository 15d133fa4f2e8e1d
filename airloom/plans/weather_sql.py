"""DuckDB SQL equivalents of the ``weather`` jobs, written against the source tables."""

from airloom.domain import WEATHER_MEASURES
from airloom.plans.readings_sql import READINGS_CLEAN

WEATHER_LIST = ", ".join(WEATHER_MEASURES)

DISTINCT_WEATHER = f"""
SELECT DISTINCT insee, make_timestamp(epoch_us(date_utc))::DATE AS obs_date, {WEATHER_LIST} FROM weather_daily
"""

RESPONSE_DAYS = f"""
SELECT response_id, insee, make_timestamp((daily.time_start + i * daily.interval_s) * 1000000)::DATE AS obs_date,
    latitude, longitude, fetched_at,
    {", ".join(f"CASE WHEN NOT isnan(daily.{m}[i + 1]) THEN daily.{m}[i + 1] END AS {m}" for m in WEATHER_MEASURES)}
FROM (
    SELECT *, unnest(range(ceil((daily.time_end - daily.time_start) / daily.interval_s)::BIGINT)) AS i
    FROM weather_responses WHERE daily.interval_s >= 1
)
"""

NEWEST_RESPONSE_DAYS = f"""
SELECT insee, obs_date, response_id, {WEATHER_LIST} FROM ({RESPONSE_DAYS})
QUALIFY row_number() OVER (PARTITION BY insee, obs_date ORDER BY fetched_at DESC, response_id DESC) = 1
"""

COMMUNE_CENTROIDS = """
WITH polygon AS (
    SELECT insee, generate_subscripts(polygons, 1) AS p, unnest(polygons) AS rings FROM commune_shapes
), ring AS (
    SELECT insee, p, generate_subscripts(rings, 1) AS r, unnest(rings) AS vertices FROM polygon
), triangle AS (
    SELECT insee, p, r, vertices[1] AS a, unnest(vertices[:-2]) AS b, unnest(vertices[2:]) AS c FROM ring
), signed AS (
    SELECT *, (b.lon - a.lon) * (c.lat - a.lat) - (c.lon - a.lon) * (b.lat - a.lat) AS area FROM triangle
), weighted AS (
    SELECT *, area * sign(sum(area) OVER (PARTITION BY insee, p, r)) * IF(r = 1, 1, -1) AS weight FROM signed
)
SELECT insee,
    sum(weight * (a.lon + b.lon + c.lon) / 3) / nullif(sum(weight), 0) AS lon,
    sum(weight * (a.lat + b.lat + c.lat) / 3) / nullif(sum(weight), 0) AS lat
FROM commune_shapes LEFT JOIN weighted USING (insee) GROUP BY insee
"""

WEATHER_REQUEST_BATCHES = f"""
SELECT insee, i // 25 AS batch_no, (i % 25)::INT AS slot, lon, lat
FROM (SELECT *, row_number() OVER (ORDER BY insee) - 1 AS i FROM ({COMMUNE_CENTROIDS}) WHERE lon IS NOT NULL)
"""

WEATHER_RESPONSE_EXPAND = f"SELECT * EXCLUDE (fetched_at) FROM ({RESPONSE_DAYS})"

WEATHER_REFETCH_LIST = f"""
WITH covered AS (
    SELECT insee AS ninsee, obs_date FROM ({DISTINCT_WEATHER}) WHERE temperature_2m_mean IS NOT NULL
    UNION SELECT insee, obs_date FROM ({RESPONSE_DAYS}) WHERE temperature_2m_mean IS NOT NULL
)
SELECT ninsee, count(*) AS missing_days, min(obs_date) AS first_missing, max(obs_date) AS last_missing,
    (SELECT count(*) FROM weather_responses WHERE insee = ninsee AND daily IS NULL) AS failed_calls
FROM ({READINGS_CLEAN}) ANTI JOIN covered USING (ninsee, obs_date) GROUP BY ninsee
"""

WEATHER_RESUME_LOAD = f"""
SELECT insee, obs_date, {WEATHER_LIST}, response_id
FROM (({DISTINCT_WEATHER}) UNION ALL BY NAME ({RESPONSE_DAYS}))
QUALIFY row_number() OVER (PARTITION BY insee, obs_date ORDER BY fetched_at NULLS FIRST, response_id) = 1
"""

WEATHER_REVISION_UPSERT = f"""
SELECT insee, obs_date,
    {", ".join(f"IF(response_id IS NULL, s.{m}, r.{m}) AS {m}" for m in WEATHER_MEASURES)},
    CASE WHEN s.insee IS NULL THEN 'inserted'
        WHEN response_id IS NOT NULL AND ({" OR ".join(f"s.{m} IS DISTINCT FROM r.{m}" for m in WEATHER_MEASURES)})
        THEN 'updated' ELSE 'kept' END AS change_kind
FROM ({DISTINCT_WEATHER}) s FULL JOIN ({NEWEST_RESPONSE_DAYS}) r USING (insee, obs_date)
"""
