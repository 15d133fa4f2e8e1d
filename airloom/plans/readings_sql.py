"""DuckDB SQL equivalents of the ``readings`` plans, run against the source tables."""

JUDGED_DELIVERIES = r"""
SELECT *, CASE
    WHEN code IS NULL OR code = '' THEN 'no_code'
    WHEN code IN ('0', '75', '77', '78', '91', '92', '93', '94', '95') THEN 'area_total'
    WHEN obs_date IS NULL THEN 'bad_date' END AS fault
FROM (
    SELECT *, trim(ninsee, ' ') AS code,
        CASE WHEN regexp_full_match(trim(date_text, ' '), '\d{1,2}/\d{1,2}/\d{4}')
            THEN try_strptime(trim(date_text, ' '), '%d/%m/%Y')::DATE END AS obs_date
    FROM air_readings
)
"""

VALID_READINGS = f"""
SELECT DISTINCT code AS ninsee, obs_date, reading_id, no2, o3, pm10, received_at
FROM ({JUDGED_DELIVERIES}) WHERE fault IS NULL
"""

READINGS_CLEAN = f"""
SELECT ninsee, obs_date, reading_id, no2, o3, pm10 FROM ({VALID_READINGS})
QUALIFY row_number() OVER (PARTITION BY ninsee, obs_date ORDER BY received_at DESC, reading_id DESC) = 1
"""

READINGS_QUARANTINE = f"""
SELECT DISTINCT reading_id, ninsee, date_text, coalesce(fault, 'superseded') AS reason
FROM ({JUDGED_DELIVERIES}) WHERE reading_id NOT IN (SELECT reading_id FROM ({READINGS_CLEAN}))
"""

READINGS_SORTED_EXPORT = f"""
SELECT ninsee, obs_date, left(ninsee, 2) AS department,
    row_number() OVER (PARTITION BY ninsee ORDER BY obs_date)::INT AS day_no,
    dayname(obs_date) AS weekday_name, strftime(obs_date, '%m') AS month_text, no2, o3, pm10
FROM ({READINGS_CLEAN})
"""

OUTCOME_VALUE_COUNTS = f"""
SELECT outcome, index_value, count(*) AS n_rows,
    (count(*) / sum(count(*)) OVER (PARTITION BY outcome))::DOUBLE AS row_share
FROM ({READINGS_CLEAN}) UNPIVOT (index_value FOR outcome IN (no2, o3, pm10))
GROUP BY outcome, index_value
"""
