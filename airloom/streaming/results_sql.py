"""DuckDB reference queries over the source tables, giving each stream's expected output after all input is processed."""

from airloom.plans.diagnostics_sql import SCORED_ROWS
from airloom.plans.readings_sql import JUDGED_DELIVERIES, READINGS_CLEAN, VALID_READINGS
from airloom.plans.weather_sql import (
    DISTINCT_WEATHER,
    NEWEST_RESPONSE_DAYS,
    WEATHER_LIST,
)

STREAM_WEATHER_LOAD = NEWEST_RESPONSE_DAYS

STREAM_READINGS_UPSERT = f"""
SELECT * FROM ({READINGS_CLEAN})
JOIN (SELECT ninsee, obs_date, count(*) AS n_versions FROM ({VALID_READINGS}) GROUP BY ALL) USING (ninsee, obs_date)
"""

STREAM_PANEL_JOIN = f"""
SELECT reading_id, ninsee, r.obs_date, no2, o3, pm10, {WEATHER_LIST}
FROM ({VALID_READINGS}) r JOIN ({DISTINCT_WEATHER}) w ON ninsee = insee AND r.obs_date = w.obs_date
WHERE temperature_2m_mean IS NOT NULL
"""

STREAM_SMOOTHING_STATE = f"""
SELECT ninsee, outcome, count(*) AS n_days, max(obs_date) AS last_day,
    list_reduce(list(value ORDER BY obs_date), lambda level, x: 0.5 * x + 0.5 * level) AS forecast
FROM ({READINGS_CLEAN}) UNPIVOT (value FOR outcome IN (no2, o3, pm10)) GROUP BY ninsee, outcome
"""

STREAM_ERROR_MONITOR = f"""
SELECT run_name, date_trunc('week', obs_date)::DATE AS week_start, count(*) AS n_rows,
    sqrt(avg(residual ** 2)) AS rmse, avg(abs_error) AS mae, avg(residual) AS mean_residual
FROM ({SCORED_ROWS}) GROUP BY ALL
"""

STREAM_FEED_QUALITY = f"""
SELECT arrival_day, count(*) AS n_rows, count(DISTINCT reading_id) AS n_readings,
    count(DISTINCT reading_id) FILTER (fault IS NOT NULL) AS n_invalid,
    count(DISTINCT reading_id) FILTER (fault IS NULL AND arrival_day > obs_date + 1) AS n_late,
    count(DISTINCT reading_id) FILTER (fault IS NULL AND no2 + o3 + pm10 IS NULL) AS n_incomplete
FROM (SELECT *, make_timestamp(epoch_us(received_at))::DATE AS arrival_day FROM ({JUDGED_DELIVERIES}))
GROUP BY arrival_day
"""
