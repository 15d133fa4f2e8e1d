"""DuckDB SQL equivalents of the ``indicators`` plans, run against the source tables."""

from airloom.domain import REGION_DEPARTMENTS
from airloom.plans.indicators import ENERGY, SOCIO_ECONOMIC, IndicatorSet

SHEET_CELLS_LONG = r"""
SELECT file_id, line_no, header_text, sheet, trim(cells[1], ' ') AS code,
    CASE WHEN regexp_full_match(cells[place], ' *-?\d+([.,]\d+)? *')
        THEN replace(cells[place], ',', '.')::DOUBLE END AS amount
FROM sheet_rows
JOIN (
    SELECT file_id, generate_subscripts(cells, 1) AS place, unnest(cells) AS header_text
    FROM sheet_rows WHERE line_no = 4
) USING (file_id)
WHERE line_no > 4 AND place > 2 AND regexp_matches(code, '^\d')
"""

REGIONAL_CELLS = f"""
SELECT * FROM ({SHEET_CELLS_LONG}) WHERE left(code, 2) IN {REGION_DEPARTMENTS}
QUALIFY rank() OVER (PARTITION BY sheet, code ORDER BY file_id DESC, line_no DESC) = 1
"""


def _merged(indicators: IndicatorSet, raw_name_sql: str) -> str:
    return f"""
    WITH cell AS (
        SELECT *, list_position({list(indicators.sheets)}, sheet) AS turn FROM ({REGIONAL_CELLS})
        WHERE sheet IN {indicators.sheets}
    ), suffixed AS (
        SELECT *, CASE WHEN turn < max(turn) OVER same THEN '.x' WHEN turn > min(turn) OVER same THEN '.y'
            ELSE '' END AS suffix
        FROM cell WINDOW same AS (PARTITION BY header_text)
    )
    SELECT code AS ninsee,
        {", ".join(f"max(amount) FILTER (clean_name = '{name}') AS {name}" for name in indicators.columns)}
    FROM suffixed LEFT JOIN name_crosswalk ON raw_name = {raw_name_sql}
    GROUP BY code HAVING min(turn) = 1
    """


SOCIO_INDICATORS = _merged(SOCIO_ECONOMIC, "header_text || suffix")

ENERGY_INDICATORS = _merged(ENERGY, "replace(header_text, 'x000d', '')")

CROSSWALK_COVERAGE = r"""
WITH header AS (
    SELECT sheet, header_text, replace(header_text, 'x000d', '') AS bare, count(DISTINCT file_id) AS n_files
    FROM (SELECT sheet, file_id, unnest(cells) AS header_text FROM sheet_rows WHERE line_no = 4) GROUP BY ALL
), named AS (
    SELECT sheet, header_text, n_files, regexp_replace(lower(bare), '[ \n]', '_', 'g') AS normal_name,
        coalesce(a.clean_name, b.clean_name) AS clean_name
    FROM header LEFT JOIN name_crosswalk a ON a.raw_name = header_text LEFT JOIN name_crosswalk b ON b.raw_name = bare
)
SELECT *, CASE WHEN clean_name = 'Drop' THEN 'dropped' WHEN clean_name IS NOT NULL THEN 'renamed'
    WHEN header_text || '.x' IN (SELECT raw_name FROM name_crosswalk) THEN 'clash' ELSE 'unmapped' END AS verdict
FROM named
"""

SHEET_NULL_PROFILE = f"""
SELECT sheet, header_text, count(*) AS n_communes, count(*) - count(amount) AS n_null,
    100 * n_null / n_communes AS null_pct
FROM ({REGIONAL_CELLS}) GROUP BY sheet, header_text
"""

HOUSING_GAP_ROWS = f"""
SELECT code AS ninsee, count(*)::INT AS n_watched, (count(*) - count(amount))::INT AS n_missing
FROM ({REGIONAL_CELLS}) WHERE sheet = 'housing' AND contains(header_text, '2015-2019')
GROUP BY code HAVING n_missing > 0
"""
