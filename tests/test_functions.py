from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, corr, expr

from airloom.functions import dates, parsing, rowwise, seeded, sql
from airloom.functions.geometry import centroid
from airloom.sources.tables import SCHEMAS
from airloom.workspace import create_small_table


def evaluate_expression(spark, data_type, values, expression):
    return [
        row[0]
        for row in create_small_table(
            spark, [(value,) for value in values], f"x {data_type}"
        )
        .select(expression)
        .collect()
    ]


def test_parse_number_rejects_malformed_input(spark):
    valid = {"12,5": 12.5, " -3.25 ": -3.25, "007": 7.0}
    invalid = [
        "abc",
        "",
        None,
        "NaN",
        "1e5",
        "12d",
        "1,",
        ",5",
        "1,2,3",
        "+4",
        "1 200",
        "5\n",
        "\t5",
        "< 5",
    ]
    parsed = evaluate_expression(
        spark, "string", [*valid, *invalid], parsing.parse_number(col("x"))
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]
    assert evaluate_expression(
        spark, "string", ["12,5", "12.5"], parsing.parse_number(col("x"), ".")
    ) == [None, 12.5]


def test_parse_day_first_date_rejects_invalid_dates(spark):
    valid = {"2/1/2017": date(2017, 1, 2), " 29/02/2016 ": date(2016, 2, 29)}
    invalid = [
        "31/02/2017",
        "29/02/2017",
        "2017-01-02",
        "2/1/17",
        "0/1/2017",
        "1/13/2017",
        "1/1/0000",
        "2/1/2017\n",
        "",
        None,
    ]
    parsed = evaluate_expression(
        spark, "string", [*valid, *invalid], parsing.parse_day_first_date(col("x"))
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_iso_date_ignores_time_of_day(spark):
    inputs = [
        "2017-03-04",
        "2017-03-04 23:00:00+00:00",
        "2017-02-30",
        "04/03/2017",
        "2017",
    ]
    assert (
        evaluate_expression(spark, "string", inputs, parsing.parse_iso_date(col("x")))
        == [date(2017, 3, 4)] * 2 + [None] * 3
    )


def test_parse_point_extracts_coordinates(spark):
    points = evaluate_expression(
        spark,
        "string",
        ["c(2.35, 48.85)", "c(-1,2)", "c(2.35)", None],
        parsing.parse_point(col("x")),
    )
    assert [tuple(point) for point in points] == [
        (2.35, 48.85),
        (-1.0, 2.0),
        (2.35, None),
        (None, None),
    ]


def test_to_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2017, 3, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    assert evaluate_expression(
        spark, "timestamp", timestamps, dates.to_utc_date("x")
    ) == [date(2017, 3, 1), date(1969, 12, 31)]


def test_calendar_indicators_one_hot_encode_weekday_and_month(spark):
    indicators = dates.calendar_indicators("x")
    [flags] = evaluate_expression(
        spark, "date", [date(2017, 12, 31)], expr(sql.array_sql(indicators.values()))
    )
    assert [name for name, flag in zip(indicators, flags, strict=True) if flag] == [
        "is_sunday",
        "is_december",
    ]
    assert evaluate_expression(
        spark, "date", [date(2017, 1, 1), date(2017, 1, 2)], dates.week_start("x")
    ) == [date(2016, 12, 26), date(2017, 1, 2)]


def test_rowwise_sums_ignore_or_propagate_nulls(spark):
    df = create_small_table(
        spark, [(1.0, 2.0), (1.0, None), (None, None)], "`a.x` double, b double"
    )
    columns = df.columns
    result_df = df.select(
        rowwise.sum_ignore_nulls(columns),
        rowwise.sum_propagate_nulls(columns),
        rowwise.count_nulls(columns),
        rowwise.any_null(columns),
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (3, 3, 0, False),
        (1, None, 1, True),
        (0, None, 2, True),
    ]


def test_not_in_is_null_safe_and_starts_with_any_propagates_nulls(spark):
    codes = ["75", "75056", "01001", None]
    assert evaluate_expression(
        spark, "string", codes, rowwise.null_safe_not_in(col("x"), ["75"])
    ) == [False, True, True, True]
    assert evaluate_expression(
        spark, "string", codes, rowwise.starts_with_any(col("x"), ["75", "77"])
    ) == [True, True, False, None]


def test_sql_literals_round_trip(spark):
    special_chars = 'l\'été \\ "${x}"\n`'
    assert tuple(
        spark.range(1)
        .selectExpr(
            sql.text(special_chars),
            sql.double_literal(-0.1 - 0.2),
            sql.double_literal(1e-300),
        )
        .first()
    ) == (special_chars, -0.1 - 0.2, 1e-300)


def test_quoted_identifiers_round_trip_and_reject_variable_substitution(spark):
    identifier = "l'été.x \\ $ {x}\n`"
    assert spark.range(1).selectExpr(f"id AS {sql.quoted(identifier)}").columns == [
        identifier
    ]
    with pytest.raises(ValueError, match="variable"):
        sql.quoted("${x}")


def test_seeded_uniform_is_uniform_and_uncorrelated_across_seeds(spark):
    samples_df = spark.range(20_000).select(
        seeded.seeded_uniform(1, "id").alias("a"),
        seeded.seeded_uniform(2, "id").alias("b"),
    )
    minimum, mean, maximum, correlation = samples_df.agg(
        F.min("a"), avg("a"), F.max("a"), corr("a", "b")
    ).first()
    assert (
        0 <= minimum < 0.001
        and 0.999 < maximum < 1
        and abs(mean - 0.5) < 0.01
        and abs(correlation) < 0.03
    )


def make_ring(*vertices):
    return [
        {"lon": float(lon), "lat": float(lat)}
        for lon, lat in (*vertices, *vertices[:1])
    ]


SQUARE = make_ring((0, 0), (4, 0), (4, 4), (0, 4))


@pytest.mark.parametrize(
    ("polygons", "expected"),
    [
        ([[make_ring((0, 0), (6, 0), (0, 3))]], (2, 1)),
        ([[make_ring((0, 3), (6, 0), (0, 0))]], (2, 1)),
        ([[SQUARE, make_ring((0, 0), (2, 0), (2, 2), (0, 2))]], (7 / 3, 7 / 3)),
        ([[SQUARE], [make_ring((10, 0), (10, 2), (12, 2), (12, 0))]], (3.8, 1.8)),
        ([[SQUARE], [make_ring((9, 9), (9, 9), (9, 9))], [make_ring()]], (2, 2)),
        ([[make_ring((1, 1), (1, 1), (1, 1))]], None),
        ([], None),
        (None, None),
    ],
)
def test_centroid_is_area_weighted(spark, polygons, expected):
    shapes_df = create_small_table(
        spark, [("1", "a", polygons)], SCHEMAS["commune_shapes"]
    )
    actual = shapes_df.select(centroid(col("polygons"))).first()[0]
    assert (
        actual is None if expected is None else tuple(actual) == pytest.approx(expected)
    )
