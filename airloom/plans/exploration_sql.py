"""DuckDB reference queries that reproduce the exact results of ``exploration`` from the source tables."""

from airloom.domain import DAILY_MEASURES, OUTCOMES
from airloom.plans.panel_sql import MERGED_PANEL, WEATHER_PANEL, unpivot_panel_sql
from airloom.plans.weather_sql import DISTINCT_WEATHER, WEATHER_LIST

WEATHER_VALUES = f"SELECT * FROM ({DISTINCT_WEATHER}) UNPIVOT INCLUDE NULLS (value FOR measure IN ({WEATHER_LIST}))"

_SUMMARY = """
count(value) AS n_values, count(*) - count(value) AS n_missing, min(value) AS minimum,
quantile_cont(value, 0.25) AS q1, median(value) AS median, avg(value) AS mean, quantile_cont(value, 0.75) AS q3,
max(value) AS maximum, stddev_samp(value) AS sd
"""

WEATHER_SUMMARY = f"SELECT measure, {_SUMMARY} FROM ({WEATHER_VALUES}) GROUP BY measure"

_HISTOGRAM = f"""
WITH cell AS MATERIALIZED ({{cells}}), layout AS (
    SELECT *, CASE WHEN maximum = minimum THEN 1 WHEN q3 = q1 THEN (maximum - minimum) / 30
        ELSE 2 * (q3 - q1) / pow(n_values, 1 / 3) END AS bin_width
    FROM (SELECT measure, {_SUMMARY} FROM cell GROUP BY measure)
), binned AS (
    SELECT *, floor((value - minimum) / bin_width)::BIGINT AS free, IF(q3 = q1, least(free, 29), free) AS bin_no
    FROM cell JOIN layout USING (measure) WHERE value IS NOT NULL
)
SELECT measure, bin_no, minimum + bin_no * bin_width AS bin_low, bin_width, count(*) AS n_rows,
    count(*) / (n_values * bin_width) AS density
FROM binned GROUP BY measure, bin_no, minimum, bin_width, n_values
"""

_COMMUNE_CELLS = f"""
SELECT * FROM ({unpivot_panel_sql(MERGED_PANEL)}) WHERE measure NOT IN {DAILY_MEASURES}
QUALIFY 5 * count(value) OVER (PARTITION BY measure) >= 4 * count(*) OVER (PARTITION BY measure)
"""

FD_HISTOGRAM = _HISTOGRAM.format(cells=WEATHER_VALUES)

COMMUNE_FEATURE_HISTOGRAMS = _HISTOGRAM.format(cells=_COMMUNE_CELLS)

WEATHER_CORRELATIONS = f"""
WITH cell AS MATERIALIZED ({unpivot_panel_sql(WEATHER_PANEL)})
SELECT a.measure AS measure_a, b.measure AS measure_b, count(a.value + b.value) AS n_pairs,
    nullif(corr(a.value, b.value), 'NaN') AS r
FROM cell a JOIN cell b USING (ninsee, obs_date) WHERE a.measure < b.measure GROUP BY 1, 2
"""

_HEXAGONS = """
WITH point AS (
    SELECT feature, outcome,
        round(60 * (x - min(x) OVER pair) / nullif(max(x) OVER pair - min(x) OVER pair, 0), 9) AS u,
        round(60 * (y - min(y) OVER pair) / nullif(max(y) OVER pair - min(y) OVER pair, 0), 9) AS v
    FROM ({features}) UNPIVOT (y FOR outcome IN (no2, o3, pm10))
    WINDOW pair AS (PARTITION BY feature, outcome)
), nearby AS (
    SELECT *, (floor(u) + i % 3 - 1)::INT AS hex_col, (floor(v / (sqrt(3) / 2)) + i // 3)::INT AS hex_row
    FROM (SELECT *, count(*) AS n, unnest(range(6)) AS i FROM point WHERE u + v IS NOT NULL GROUP BY 1, 2, 3, 4)
), nearest AS (
    FROM nearby QUALIFY row_number() OVER (
        PARTITION BY feature, outcome, u, v
        ORDER BY (u - hex_col - hex_row % 2 * 0.5) ** 2 + (v - hex_row * sqrt(3) / 2) ** 2, hex_row DESC, hex_col DESC
    ) = 1
)
SELECT feature, outcome, hex_col, hex_row, sum(n)::BIGINT AS n_rows FROM nearest GROUP BY ALL
"""

HEXBIN_COUNTS = _HEXAGONS.format(
    features=f"FROM ({WEATHER_PANEL}) UNPIVOT (x FOR feature IN ({WEATHER_LIST}))"
)

COMMUNE_FEATURE_HEXBINS = _HEXAGONS.format(features=f"""
    SELECT measure AS feature, value AS x, no2, o3, pm10
    FROM ({_COMMUNE_CELLS}) JOIN ({WEATHER_PANEL}) USING (ninsee, obs_date) WHERE value IS NOT NULL
    """)

MODELLED_DAYS = f"""
SELECT * FROM ({WEATHER_PANEL})
QUALIFY row_number() OVER (PARTITION BY ninsee ORDER BY obs_date) > 3
    AND bool_and(temperature_2m_max IS NOT NULL) OVER (PARTITION BY ninsee)
"""

_STATISTICS = {
    "Minimum": "min({})",
    "1st Quartile": "quantile_cont({}, 0.25)",
    "Median": "median({})",
    "Mean": "avg({})",
    "3rd Quartile": "quantile_cont({}, 0.75)",
    "Maximum": "max({})",
    "Standard Deviation": "stddev_samp({})",
}

OUTCOME_SUMMARY = f"WITH modelled AS MATERIALIZED ({MODELLED_DAYS})" + " UNION ALL ".join(
    f"""
    SELECT '{label}' AS statistic, {", ".join(f"round_even({agg_template.format(outcome)}, 1) AS {outcome}" for outcome in OUTCOMES)}
    FROM modelled
    """ for label, agg_template in _STATISTICS.items()
)

FEATURE_PROFILE_REPORT = f"""
WITH cell AS MATERIALIZED ({unpivot_panel_sql(MERGED_PANEL)}), own AS (
    SELECT measure AS feature, {_SUMMARY} FROM cell WHERE measure NOT IN {OUTCOMES}
    GROUP BY measure HAVING 5 * n_missing <= count(*)
), related AS (
    SELECT x.measure AS feature, y.measure AS outcome, count(x.value + y.value) AS n_pairs,
        regr_avgx(y.value, x.value) AS pair_mean_x, regr_avgy(y.value, x.value) AS pair_mean_y,
        nullif(corr(y.value, x.value), 'NaN') AS r, nullif(regr_slope(y.value, x.value), 'NaN') AS slope,
        pair_mean_y - slope * pair_mean_x AS intercept
    FROM cell x JOIN cell y USING (ninsee, obs_date) WHERE y.measure IN {OUTCOMES} GROUP BY 1, 2
)
SELECT feature, outcome, own.* EXCLUDE (feature), related.* EXCLUDE (feature, outcome)
FROM own JOIN related USING (feature)
"""
