"""DuckDB reference queries that reproduce the exact results of ``diagnostics`` from the source tables."""

SCORED_ROWS = """
SELECT *, actual - predicted AS residual, abs(residual) AS abs_error FROM forecast_log WHERE residual IS NOT NULL
"""

DIAGNOSTICS_REPORT = """
SELECT run_name, count(residual) AS n_rows, count(*) - count(residual) AS n_skipped,
    sqrt(avg(residual ** 2)) AS rmse, avg(abs(residual)) AS mae,
    1 - avg(residual ** 2) / nullif(var_pop(actual) FILTER (residual IS NOT NULL), 0) AS r2,
    avg(residual) AS mean_residual, quantile_cont(abs(residual), 0.5) AS p50,
    quantile_cont(abs(residual), 0.9) AS p90, quantile_cont(abs(residual), 0.95) AS p95
FROM (SELECT *, actual - predicted AS residual FROM forecast_log) GROUP BY run_name HAVING n_rows > 0
"""

RUN_LEADERBOARD = f"""
WITH common AS (
    SELECT * FROM (SELECT *, string_split(run_name, '_')[-1] AS target FROM ({SCORED_ROWS}))
    QUALIFY count(*) OVER (PARTITION BY target, ninsee, obs_date) = count(DISTINCT run_name) OVER (PARTITION BY target)
)
SELECT *, row_number() OVER (PARTITION BY target ORDER BY rmse, run_name)::INT AS place
FROM (
    SELECT run_name, target, count(*) AS n_rows, sqrt(avg(residual ** 2)) AS rmse, avg(abs_error) AS mae
    FROM common GROUP BY ALL
)
"""

WORST_COMMUNES = f"""
SELECT run_name, ninsee, row_number() OVER (PARTITION BY run_name ORDER BY mae DESC, ninsee)::INT AS place, n_days, mae
FROM (SELECT run_name, ninsee, count(*) AS n_days, avg(abs_error) AS mae FROM ({SCORED_ROWS}) GROUP BY ALL)
QUALIFY place <= 20
"""

RESIDUAL_TREND = f"""
SELECT run_name, ninsee, obs_date, row_no, predicted, residual,
    CASE WHEN count(*) OVER around = width THEN avg(residual) OVER around END AS trend
FROM (
    SELECT *, row_number() OVER (PARTITION BY run_name ORDER BY predicted, ninsee, obs_date) AS row_no,
        greatest(count(*) OVER (PARTITION BY run_name) // 50, 1) AS width
    FROM ({SCORED_ROWS})
)
WINDOW around AS (
    PARTITION BY run_name ORDER BY row_no ROWS BETWEEN width // 2 PRECEDING AND (width - 1) // 2 FOLLOWING
)
"""


def _bin(value: str, low: str, high: str) -> str:
    return f"IF({high} = {low}, 0, least(floor(60 * ({value} - {low}) / ({high} - {low})), 59))::INT"


def _bin_within_run(value: str) -> str:
    return _bin(value, f"min({value}) OVER run", f"max({value}) OVER run")


def _bin_on_shared_limits(value: str) -> str:
    return _bin(
        value,
        "min(least(actual, predicted)) OVER run",
        "max(greatest(actual, predicted)) OVER run",
    )


_BY_RUN = f"FROM ({SCORED_ROWS}) WINDOW run AS (PARTITION BY run_name)"

RESIDUAL_HISTOGRAM = f"""
WITH bin AS (
    SELECT run_name, min(residual) AS low, max(residual) AS high, avg(residual) AS mean_residual,
        unnest(range(60))::INT AS bin_no
    FROM ({SCORED_ROWS}) GROUP BY run_name
), counted AS (
    SELECT *, count(*) AS n FROM (SELECT run_name, {_bin_within_run("residual")} AS bin_no {_BY_RUN}) GROUP BY ALL
)
SELECT run_name, bin_no, low + bin_no * (high - low) / 60 AS bin_low, coalesce(n, 0) AS n_rows, mean_residual
FROM bin LEFT JOIN counted USING (run_name, bin_no)
"""

ERROR_ECDF = f"""
SELECT run_name, ninsee, obs_date, abs_error, row_number() OVER (run ORDER BY abs_error, ninsee, obs_date) AS row_no,
    row_no / count(*) OVER run AS cum_share
{_BY_RUN}
"""

PREDICTION_GRID = f"""
SELECT *, count(*) AS n_rows FROM (
    SELECT run_name, 'fit' AS chart, {_bin_on_shared_limits("actual")} AS x_bin,
        {_bin_on_shared_limits("predicted")} AS y_bin
    {_BY_RUN}
    UNION ALL
    SELECT run_name, 'residual', {_bin_within_run("predicted")}, {_bin_within_run("residual")} {_BY_RUN}
)
GROUP BY ALL
"""
