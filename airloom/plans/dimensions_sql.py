"""DuckDB reference queries that reproduce the results of ``dimensions`` from the source tables."""

from airloom.plans.dimensions import COVER_AREAS, RAW_COMMUNE_TABLES, SECTORS

LAND_COVER_DIMENSION = f"""
SELECT *, {", ".join(f"area_{cover} / nullif(commune_area, 0) AS perc_{cover}" for cover in COVER_AREAS)},
    {" + ".join(f"perc_{cover}" for cover in COVER_AREAS)} AS share_sum
FROM (
    SELECT insee AS ninsee, max(nomcom) AS nomcom, max(st_areasha) AS commune_area,
        avg(hre) FILTER (hre <> 0) AS building_height_m,
        coalesce(sum(area_m2 * bur / 100), 0) AS area_building,
        coalesce(sum(area_m2 * ror / 100), 0) AS area_mineral,
        coalesce(sum(area_m2 * bsr / 100), 0) AS area_bare_soil,
        coalesce(sum(area_m2 * war / 100), 0) AS area_water,
        coalesce(sum(area_m2 * ver / 100 * vhr / 100), 0) AS area_tree,
        coalesce(sum(area_m2 * ver / 100 * (1 - vhr / 100)), 0) AS area_non_tree
    FROM land_zones WHERE insee IS NOT NULL GROUP BY insee
)
"""

_SECTOR_SUMS = ", ".join(
    ", ".join(
        f"(sum(coalesce({source_col}, 0)) FILTER (sector = '{s}'))::{sql_type} AS {metric}_{s}"
        for s in SECTORS
    )
    + f", coalesce(sum({source_col}) FILTER (sector IN {SECTORS}), 0)::{sql_type} AS {metric}_secteur_tous"
    for metric, source_col, sql_type in (
        ("conso_totale", "conso_totale_mwh", "DOUBLE"),
        ("nb_sites", "nb_sites", "BIGINT"),
    )
)

ELECTRICITY_DIMENSION = f"""
SELECT code_commune AS ninsee, {_SECTOR_SUMS}
FROM (SELECT *, lower(trim(code_grand_secteur, ' ')) AS sector FROM electricity_use)
WHERE code_commune IS NOT NULL GROUP BY code_commune
"""

_KILOMETRES = ", ".join(
    rf"""CASE WHEN coalesce(trim({road}, ' '), '') = '' THEN 0
        WHEN regexp_full_match({road}, ' *-?\d+(\.\d+)? *') THEN {road}::DOUBLE END AS transport_{road}"""
    for road in (
        "autoroute",
        "departementale",
        "nationale",
        "autres_routes",
        "total_general",
    )
)

TRANSPORT_DIMENSION = f"""
SELECT * FROM (SELECT ninsee, {_KILOMETRES} FROM road_lengths)
FULL JOIN (SELECT ninsee, min(distance_km) AS airport_distance FROM airport_distances GROUP BY ninsee) USING (ninsee)
WHERE ninsee <> 'Total'
"""

LAND_SHARE_CLOSURE = """
SELECT objectid, insee, bur + ror + bsr + war + ver AS pct_sum,
    CASE WHEN pct_sum IS NULL THEN 'incomplete' WHEN pct_sum < 100 THEN 'under' ELSE 'over' END AS problem
FROM land_zones WHERE pct_sum IS NULL OR pct_sum NOT BETWEEN 99.975 AND 100.025
"""

DECIMAL_COMMA_ROUND_TRIP = """
SELECT nullif(nullif(trim(COLUMNS('^(code_.*|operateur)$'), ' '), ''), 'NA'), nb_sites, conso_totale_mwh,
    nullif(nullif(trim(remarque, ' '), ''), 'NA') AS remarque
FROM electricity_use
"""

EMPTY_COLUMN_DROP = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, IF(column_type = 'VARCHAR', 'text', 'number') AS kind,
        n_rows, n_rows - n_values AS n_null, n_values > 0 AS kept
    FROM (UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM {table})
        ON COLUMNS(* EXCLUDE n_rows) INTO NAME column_name VALUE n_values)
    JOIN (DESCRIBE {table}) USING (column_name)
    """ for table in RAW_COMMUNE_TABLES)
