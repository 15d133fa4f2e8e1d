import io

import pandas as pd
import pytest

from airloom.__main__ import main
from airloom.catalog import JOBS
from airloom.plans import dimensions, indicators, panel, readings, weather
from airloom.plans.dimensions_sql import ELECTRICITY_DIMENSION
from airloom.plans.panel_sql import MERGED_PANEL
from tests.support import (
    assert_same_rows,
    to_pandas,
    query_duckdb,
    read_text,
    write_variant,
)


def test_cli_lists_and_runs_jobs(spark, tiny_dir, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    (tmp_path / "notes.txt").write_text("mine")
    for _ in range(2):
        main(
            [
                "run",
                "electricity_dimension",
                "--input",
                tiny_dir,
                "--output",
                str(tmp_path),
            ]
        )
    for subdir in ("electricity", "results/electricity_dimension"):
        assert_same_rows(
            pd.read_parquet(tmp_path / subdir),
            query_duckdb(tiny_dir, ELECTRICITY_DIMENSION),
        )
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_unmanaged_output_directory_is_not_overwritten(spark, tiny_dir, tmp_path):
    (tmp_path / "electricity").mkdir()
    (tmp_path / "electricity" / "bills.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        dimensions.electricity_dimension(spark, tiny_dir, tmp_path)
    assert (tmp_path / "electricity" / "bills.txt").read_text() == "mine"


def test_indicator_files_keep_unmapped_measures(spark, tiny_dir, tmp_path):
    returned = to_pandas(indicators.socio_indicators(spark, tiny_dir, tmp_path))
    written = pd.read_csv(
        io.StringIO(read_text(tmp_path)), sep=";", decimal=",", dtype={"ninsee": str}
    )
    assert_same_rows(written[returned.columns], returned)
    assert len(written.columns) == len(returned.columns) + 1


def test_normalized_header_collisions_are_reported(spark, tiny_dir, tmp_path):
    headers_sql = """
        SELECT 1::BIGINT AS file_id, 4::BIGINT AS line_no, 'x' AS sheet, ['Code', 'Libellé', 'É té', 'é_té'] AS cells
    """
    indicators.crosswalk_coverage(
        spark,
        write_variant(tiny_dir, tmp_path / "input", sheet_rows=headers_sql),
        tmp_path,
    )
    assert read_text(tmp_path / "name_collisions").splitlines()[1:] == [
        "x;é_té;É té;2",
        "x;é_té;é_té;2",
    ]


def test_exported_series_are_sorted_and_not_split_across_files(
    spark, tiny_dir, tmp_path
):
    readings_sql = "SELECT * REPLACE (regexp_replace(ninsee, '^77', '01') AS ninsee) FROM air_readings"
    exported = to_pandas(
        readings.readings_sorted_export(
            spark,
            write_variant(tiny_dir, tmp_path / "input", air_readings=readings_sql),
            tmp_path,
        )
    )
    part_files = [
        pd.read_csv(path, sep="\t", dtype=str)
        for path in tmp_path.glob("series/department=*/*.csv")
    ]
    assert "01" in set(exported.department) and all(
        part.set_index(["ninsee", "obs_date"]).index.is_monotonic_increasing
        for part in part_files
    )
    assert (
        sum(part.ninsee.nunique() for part in part_files) == exported.ninsee.nunique()
    )
    assert [
        line.split("\t")[0] for line in read_text(tmp_path / "preview").splitlines()
    ] == ["ninsee", *sorted(exported.ninsee)[:5]]


def test_manifest_lists_each_request_in_slot_order(spark, data_dir, tmp_path):
    batch_assignments = to_pandas(
        weather.weather_request_batches(spark, data_dir, tmp_path)
    ).sort_values("insee")
    manifest = (
        pd.read_parquet(tmp_path / "manifest")
        .sort_values("batch_no")
        .explode(["codes", "latitudes", "longitudes"])
    )
    assert (
        manifest.to_numpy().tolist()
        == batch_assignments[["batch_no", "insee", "lat", "lon"]].to_numpy().tolist()
    )


def test_tables_are_written_without_empty_columns(spark, tiny_dir, tmp_path):
    report = to_pandas(dimensions.empty_column_drop(spark, tiny_dir, tmp_path))
    assert not report.kept.all()
    for table_name, retained_cols in (
        report[report.kept].groupby("table_name").column_name
    ):
        assert (
            list(pd.read_parquet(tmp_path / "without_empty_columns" / table_name))
            == retained_cols.tolist()
        )


def test_joining_static_and_daily_tables_reconstructs_panel(spark, tiny_dir, tmp_path):
    sparse_ozone_dir = write_variant(
        tiny_dir,
        tmp_path / "input",
        air_readings="SELECT * REPLACE (IF(o3 > 30, o3, NULL) AS o3) FROM air_readings",
    )
    panel.static_dynamic_split(spark, sparse_ozone_dir, tmp_path)
    static, daily = (
        pd.read_parquet(tmp_path / name) for name in ("static_columns", "daily_columns")
    )
    expected = query_duckdb(sparse_ozone_dir, MERGED_PANEL)
    assert static.ninsee.is_unique and "o3" in static
    assert_same_rows(daily.merge(static)[expected.columns], expected)
