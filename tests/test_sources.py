import shutil
from dataclasses import replace
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id

from airloom import workspace
from airloom.functions.parsing import parse_number
from airloom.plans.weather import explode_responses
from airloom.sources import sheets
from airloom.sources.delimited import COMMA, SEMICOLON, TAB, read_delimited
from airloom.sources.outputs import OutputWriter
from airloom.sources.tables import SCHEMAS, SourceError, check_sources, load
from airloom.workspace import create_small_table
from tests.support import read_text, rows, setting, write_variant

# Synthetic strings that exercise edge cases in delimited text, such as quoting, escaping and line breaks.
EDGE_CASE_STRINGS = [
    'a;b,"c"\td',
    "back\\slash\\",
    "two\nlines",
    "dos\r\nlines\rtoo",
    "# été",
    '"',
    "007",
    "x" * 9000,
    None,
]
MULTI_LINE_DIALECT = replace(COMMA, multi_line=True)


@pytest.mark.parametrize("dialect", [MULTI_LINE_DIALECT, TAB, SEMICOLON])
def test_strings_and_numbers_round_trip_in_every_dialect(spark, tmp_path, dialect):
    schema = "note string, amount double"
    amounts = [12.5, -0.1, 1e-7, 1.5e22, None, 0.1 + 0.2, 125.0, 0.0, None]
    df = create_small_table(spark, zip(EDGE_CASE_STRINGS, amounts, strict=True), schema)
    path = OutputWriter.of(spark, tmp_path, "test").text("table", df, dialect)
    assert rows(read_delimited(spark, path, schema, dialect)) == rows(df)
    assert ("12,5" if dialect.decimal_comma else "12.5") in read_text(tmp_path)


def test_large_csv_with_single_line_records_is_split_into_partitions(spark, tmp_path):
    (tmp_path / "split_lists.csv").write_text(
        "commune,side\n" + "".join(f'{n},"a,""b"""\n' for n in range(100_000))
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "200k"):
        split_lists_df = load(spark, tmp_path, "split_lists").withColumn(
            "task", spark_partition_id()
        )
        counts = rows(split_lists_df.groupBy("side", "task").count())
    assert (
        len(counts) > 5
        and sum(n for side, _, n in counts if side == 'a,"b"') == 100_000
    )


def test_decimal_comma_output_avoids_scientific_notation(spark, tmp_path):
    expected = {
        12345678.5: "12345678,5",
        1e-4: "0,0001",
        -1.25e-7: "-0,000000125",
        -1.5e10: "-15000000000,0",
    }
    df = create_small_table(spark, [(number,) for number in expected], "amount double")
    path = OutputWriter.of(spark, tmp_path, "test").text("table", df, SEMICOLON)
    raw_df = read_delimited(spark, path, "amount string", SEMICOLON)
    assert (
        dict(raw_df.select(parse_number(col("amount")), "amount").collect()) == expected
    )


def test_only_semicolon_dialect_trims_whitespace(spark, tmp_path):
    df = create_small_table(
        spark, [(1, " a "), (2, ""), (3, " NA ")], "id int, note string"
    )
    writer = OutputWriter.of(spark, tmp_path, "test")
    trimmed, untrimmed = (
        rows(read_delimited(spark, writer.text("t", df, d), "id int, note string", d))
        for d in (SEMICOLON, COMMA)
    )
    assert (trimmed, untrimmed) == ([(1, "a"), (2, None), (3, None)], rows(df))


def test_check_sources_reports_all_schema_errors(spark, tiny_dir, tmp_path):
    check_sources(spark, tiny_dir, SCHEMAS)
    invalid_dir = write_variant(tiny_dir, tmp_path, split_lists="SELECT 1 AS commune")
    with pytest.raises(
        SourceError,
        match="commune should be string but is int; split_lists.side .* absent",
    ):
        check_sources(spark, invalid_dir, ["split_lists"])


def test_responses_are_exploded_over_their_time_range(spark):
    day = 86_400
    ranges = [(day, 3 * day + 1, day), (day, day, day), (None, day, day), (0, day, 0)]
    measures = {
        "temperature_2m_mean": [1.0, float("nan")],
        "rain_sum": [1.0, None, 3.0, 4.0],
    }
    daily = [
        {"time_start": start, "time_end": end, "interval_s": step, **measures}
        for start, end, step in ranges
    ]
    responses_df = create_small_table(
        spark,
        [(i, 0, "a", None, 0.0, 0.0, None, d) for i, d in enumerate([*daily, None])],
        SCHEMAS["weather_responses"],
    )
    assert rows(
        explode_responses(responses_df).select("obs_date", *measures, "snowfall_sum")
    ) == [
        (date(1970, 1, 2), 1.0, 1.0, None),
        (date(1970, 1, 3), None, None, None),
        (date(1970, 1, 4), None, 3.0, None),
    ]


def test_merge_sheets_aligns_by_header_and_keeps_last_row_per_code(spark):
    sheet_rows = [
        (1, 2, "first", ["75 per page", "", "1"]),
        (1, 4, "first", ["Code", "Libellé", "l'eau", "both"]),
        (1, 5, "first", ["75001", "A", "1,5", "2"]),
        (1, 6, "first", ["77001 ", "B", "3", "4", "surplus"]),
        (1, 7, "first", ["01001", "C", "5", "6"]),
        (1, 8, "first", []),
        (2, 4, "first", ["Code", "Libellé", "both", "l'eau"]),
        (2, 5, "first", ["75001", "A", "7"]),
        (3, 4, "second", ["Code", "Libellé", "both"]),
        (3, 5, "second", ["77001", "B", "8"]),
        (3, 6, "second", ["77002", "D", "9"]),
    ]
    merged_df = sheets.merge_sheets(
        create_small_table(spark, sheet_rows, SCHEMAS["sheet_rows"]),
        ["first", "second"],
        ["75", "77"],
        "code",
    )
    assert merged_df.columns == ["code", "both.x", "l'eau", "both.y"]
    assert rows(merged_df, "code") == [
        ("75001", 7.0, None, None),
        ("77001", 4.0, 3.0, 8.0),
    ]


SCHEMA = "k string, v bigint"


def test_shared_root_requires_checkpoint_dir_on_cluster():
    def make_fake_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        workspace.shared_root(
            make_fake_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(make_fake_session({}))
