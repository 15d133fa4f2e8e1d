"""DuckDB SQL equivalents of the ``panel`` plans, run against the source tables."""

from airloom.domain import DAILY_MEASURES
from airloom.plans.dimensions import SECTORS
from airloom.plans.dimensions_sql import (
    ELECTRICITY_DIMENSION,
    LAND_COVER_DIMENSION,
    TRANSPORT_DIMENSION,
)
from airloom.plans.indicators import ENERGY, SOCIO_ECONOMIC
from airloom.plans.indicators_sql import ENERGY_INDICATORS, SOCIO_INDICATORS
from airloom.plans.panel import LAND_COLUMNS
from airloom.plans.readings_sql import READINGS_CLEAN
from airloom.plans.weather_sql import DISTINCT_WEATHER, WEATHER_LIST

WEATHER_PANEL = f"""
SELECT ninsee, r.obs_date, no2, o3, pm10, {WEATHER_LIST}
FROM ({READINGS_CLEAN}) r JOIN ({DISTINCT_WEATHER}) w ON ninsee = insee AND r.obs_date = w.obs_date
WHERE temperature_2m_mean IS NOT NULL
"""

INHERITABLE_FIGURES = f"""
SELECT * FROM ({ELECTRICITY_DIMENSION})
FULL JOIN ({SOCIO_INDICATORS}) USING (ninsee) FULL JOIN ({ENERGY_INDICATORS}) USING (ninsee)
"""

RAW_PANEL = f"""
SELECT * FROM ({WEATHER_PANEL})
LEFT JOIN (SELECT ninsee, {", ".join(LAND_COLUMNS)} FROM ({LAND_COVER_DIMENSION})) USING (ninsee)
LEFT JOIN ({TRANSPORT_DIMENSION}) USING (ninsee)
LEFT JOIN ({INHERITABLE_FIGURES}) USING (ninsee)
"""

_ROADS = ("autoroute", "departementale", "nationale", "autres_routes", "total_general")
_TRANSPORT = (*(f"transport_{road}" for road in _ROADS), "airport_distance")
_INHERITED = (
    *(
        f"{metric}_{sector}"
        for metric in ("conso_totale", "nb_sites")
        for sector in (*SECTORS, "secteur_tous")
    ),
    *SOCIO_ECONOMIC.columns,
    *ENERGY.columns,
)


def _null_if_sparse_sql(name: str) -> str:
    value_sql = f"raw.{name}"
    if name in _INHERITED:
        divisor_sql = " / 20" if name.split("_")[0] in ("n", "gas", "ghg") else ""
        value_sql = f"IF(raw.is_heir, city.{name}{divisor_sql}, {value_sql})"
    return (
        f"CASE WHEN 5 * known.{name} >= 4 * known.ninsee THEN {value_sql} END AS {name}"
    )


MERGED_PANEL = f"""
WITH raw AS MATERIALIZED (
    SELECT *, ninsee LIKE '75%' AND ninsee <> '75056' AND n_population IS NULL AS is_heir FROM ({RAW_PANEL})
), known AS (
    SELECT count(COLUMNS(*)) FROM raw
)
SELECT raw.ninsee, raw.obs_date, {", ".join(map(_null_if_sparse_sql, DAILY_MEASURES))},
    {", ".join(f"coalesce(raw.{name}, 777) AS {name}" for name in LAND_COLUMNS)},
    (raw.commune_area IS NULL)::INT AS land_missing,
    {", ".join(map(_null_if_sparse_sql, _TRANSPORT + _INHERITED))}
FROM known, raw LEFT JOIN ({INHERITABLE_FIGURES}) city ON city.ninsee = IF(raw.is_heir, '75056', NULL)
"""


def unpivot_panel_sql(panel_query: str) -> str:
    """Return SQL that unpivots a wide panel into ``measure`` and ``value`` columns, including nulls."""
    return f"""
    SELECT * FROM (SELECT ninsee, obs_date, COLUMNS(* EXCLUDE (ninsee, obs_date))::DOUBLE FROM ({panel_query}))
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (ninsee, obs_date))))
    """


PANEL_NULL_TRIAGE = f"""
SELECT *, null_pct > 20 AS pruned,
    CASE WHEN n_null = 0 THEN 'complete' WHEN null_pct < 15 THEN 'impute' ELSE 'drop' END AS verdict,
    row_number() OVER (ORDER BY n_null DESC, measure)::INT AS place
FROM (
    SELECT measure, count(*) - count(value) AS n_null, 100 * n_null / count(*) AS null_pct
    FROM ({unpivot_panel_sql(RAW_PANEL)}) GROUP BY measure
)
"""

STATIC_DYNAMIC_SPLIT = f"""
SELECT measure, count(*) FILTER (n_values > 1) AS varying_communes, varying_communes = 0 AS is_static
FROM (
    SELECT measure, ninsee, count(*) AS n_values
    FROM (SELECT DISTINCT measure, ninsee, value FROM ({unpivot_panel_sql(MERGED_PANEL)})) GROUP BY ALL
)
GROUP BY measure
"""

SOURCE_COVERAGE = f"""
SELECT r.*, date_diff('day', first_day, last_day) + 1 - n_days AS gap_days,
    (SELECT count(*) FROM ({WEATHER_PANEL}) w WHERE w.ninsee = r.ninsee) AS weather_days,
    EXISTS (FROM land_zones WHERE insee = r.ninsee) AS has_land,
    EXISTS (FROM electricity_use WHERE code_commune = r.ninsee) AS has_electricity,
    EXISTS (FROM road_lengths t WHERE t.ninsee = r.ninsee) AS has_roads,
    EXISTS (FROM airport_distances t WHERE t.ninsee = r.ninsee) AS has_airport
FROM (
    SELECT ninsee, count(*) AS n_days, min(obs_date) AS first_day, max(obs_date) AS last_day
    FROM ({READINGS_CLEAN}) GROUP BY ninsee
) r
"""

LAND_FLAG_COUNTS = f"""
SELECT land_missing, count(*) AS n_rows, count(DISTINCT ninsee) AS n_communes,
    avg(no2) AS mean_no2, avg(o3) AS mean_o3, avg(pm10) AS mean_pm10
FROM (
    SELECT *, (NOT EXISTS (FROM land_zones WHERE insee = ninsee AND st_areasha IS NOT NULL))::INT AS land_missing
    FROM ({WEATHER_PANEL})
)
GROUP BY land_missing
"""
