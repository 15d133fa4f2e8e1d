"""End-to-end job tests on a small synthetic dataset, checked against hand-computed results."""

from datetime import UTC, date, datetime

import pytest

from airloom.catalog import JOBS
from airloom.domain import WEATHER_MEASURES
from airloom.sources.tables import SCHEMAS
from airloom.workspace import create_small_table
from tests.support import rows

DAYS = {"75101": (1, 2), "75102": (1,), "77001": range(1, 9)}
RECEIVED_AT = datetime(2017, 2, 1, tzinfo=UTC)


def sheet(
    file_id: int, sheet_name: str, headers: list[str], *data_rows: tuple
) -> list[tuple]:
    all_rows = [
        ["Code", "Libellé", *headers],
        *([code, "name", *values] for code, *values in data_rows),
    ]
    return [
        (file_id, line_no, sheet_name, cells)
        for line_no, cells in enumerate(all_rows, start=4)
    ]


# District 75102 has no weather data, and only 77001 has land data. Paris itself (75056) has no air readings.
TABLES = {
    "air_readings": [
        *(
            (int(code) * 10 + d, f"{d}/1/2017", code, 10.0 * d, 1.0, 2.0, RECEIVED_AT)
            for code in DAYS
            for d in DAYS[code]
        ),
        (1, "01/01/2017", " 77001", 99.0, 99.0, 99.0, RECEIVED_AT),
        (2, "31/2/2017", "77001", 1.0, 1.0, 1.0, RECEIVED_AT),
        (3, "nonsense", "75", 1.0, 1.0, 1.0, RECEIVED_AT),
        *[(4, "1/1/2017", " ", 1.0, 1.0, 1.0, RECEIVED_AT)] * 2,
    ],
    "weather_daily": [
        (
            code,
            datetime(2017, 1, day, tzinfo=UTC),
            48.0,
            2.0,
            *[5.0] * len(WEATHER_MEASURES),
        )
        for code in ("75101", "77001")
        for day in DAYS[code]
    ],
    "land_zones": [
        (
            1,
            "77001",
            "A",
            "77",
            "1",
            1000.0,
            400.0,
            6.0,
            1.0,
            50.0,
            0.0,
            0.0,
            0.0,
            50.0,
            25.0,
        ),
        (
            2,
            "77001",
            "A",
            "77",
            "1",
            1000.0,
            100.0,
            0.0,
            1.0,
            0.0,
            20.0,
            30.0,
            50.0,
            0.0,
            None,
        ),
        (
            3,
            None,
            "B",
            "77",
            "1",
            1000.0,
            100.0,
            9.0,
            1.0,
            100.0,
            0.0,
            0.0,
            0.0,
            0.0,
            0.0,
        ),
    ],
    "electricity_use": [
        ("75056", "grid", "TERTIAIRE", None, 4, 80.0, None),
        ("77001", "grid", "TERTIAIRE", None, 4, 3.0, None),
    ],
    "road_lengths": [
        ("77001", " 1.5", "", None, "n.d.", "2,5"),
        ("Total", "9", "9", "9", "9", "9"),
    ],
    "airport_distances": [
        ("75101", "far", 30.0),
        ("75101", "near", 12.0),
        (None, "near", 1.0),
    ],
    "sheet_rows": [
        *sheet(
            1,
            "demography",
            ["People", "Deaths"],
            ("75056", "2000", "7,5"),
            ("77001", "50", "9"),
            ("01001",),
        ),
        *sheet(
            2,
            "housing",
            ["Built 2015-2019", "Sold 2015-2019", "Old"],
            ("75056", "1", "2", "NA"),
            ("77001", "3"),
        ),
    ],
    "name_crosswalk": [("People", "n_population"), ("Deaths", "mortality_rate")],
    "split_lists": [
        ("75102", "train"),
        ("75102", "train"),
        ("78001", "test"),
        ("77001", "train"),
        ("77001", "test"),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    for name, records in TABLES.items():
        create_small_table(spark, records, SCHEMAS[name]).coalesce(1).write.parquet(
            str(input_dir / f"{name}.parquet")
        )
    return lambda job_name: JOBS[job_name](spark, str(input_dir))


def test_district_is_allocated_one_twentieth_of_city_population_when_another_lacks_weather(
    run,
):
    columns = [
        "n_population",
        "mortality_rate",
        "conso_totale_tertiaire",
        "land_missing",
        "perc_tree",
    ]
    assert rows(
        run("merged_panel").groupBy("ninsee", *columns, "airport_distance").count()
    ) == [
        ("75101", 100, 7.5, 80, 1, 777, None, 2),
        ("77001", 50, 9, 3, 0, 0.05, None, 8),
    ]


def test_column_with_20_percent_nulls_is_publishable_but_not_imputed(run):
    triage = {row.measure: row[1:5] for row in run("panel_null_triage").collect()}
    assert triage["no2"] == (0, 0, False, "complete")
    assert triage["n_population"] == (2, 20, False, "drop")
    assert triage["airport_distance"] == (8, 80, True, "drop")


def test_land_cover(run):
    areas = (200, 20, 30, 50, 50, 150)
    (row,) = rows(run("land_cover_dimension"))
    assert row[:2] == ("77001", "A") and row[2:] == pytest.approx(
        (1000, 6, *areas, *(a / 1000 for a in areas), 0.5)
    )


def test_land_flags(run):
    assert rows(run("land_flag_counts")) == [(0, 8, 1, 45, 1, 2), (1, 2, 1, 15, 1, 2)]


def test_transport(run):
    assert rows(run("transport_dimension")) == [
        ("75101", *[None] * 5, 12),
        ("77001", 1.5, 0, 0, None, None, None),
    ]


def test_quarantine(run):
    reasons = rows(run("readings_quarantine").select("reading_id", "reason"))
    assert reasons == [
        (1, "superseded"),
        (2, "bad_date"),
        (3, "area_total"),
        (4, "no_code"),
    ]


def test_commune_in_both_splits_is_assigned_to_test_set(run):
    assert rows(run("split_apply")) == [
        ("75102", date(2017, 1, 1), "train", 10, 1, 2),
        *(("77001", date(2017, 1, day), "test", 10 * day, 1, 2) for day in range(1, 9)),
        ("78001", None, "test", None, None, None),
    ]


def test_sheet_missing_values(run):
    null_percentages = dict(
        run("sheet_null_profile").select("header_text", "null_pct").collect()
    )
    assert null_percentages == {
        "People": 0,
        "Deaths": 0,
        "Built 2015-2019": 0,
        "Sold 2015-2019": 50,
        "Old": 100,
    }
    assert rows(run("housing_gap_rows")) == [("77001", 2, 1)]
