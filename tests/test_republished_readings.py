"""A commune whose readings are republished many times must not cause partition skew."""

from airloom.operators.ordering import latest_per_key, deduplicate_within_batches
from airloom.operators.partitioning import dealt_by
from airloom.plans import readings
from tests.support import rows


def test_batch_deduplication_keeps_latest_row_per_key_with_nulls_and_duplicates(spark):
    duplicate_ids_df = spark.range(0, 6000, 1, 2).selectExpr("id div 2 AS id")
    df = duplicate_ids_df.selectExpr(
        "id",
        "nullif(string(id % 7), '3') AS code",
        "timestamp_seconds(nullif(id % 14, 7)) AS at",
    )
    deduplicated_df = deduplicate_within_batches(df, ["code"], ["at", "id"])
    actual, expected = (
        rows(latest_per_key(input_df, ["code"], ["at", "id"]), "id")
        for input_df in (deduplicated_df, df)
    )
    assert deduplicated_df.count() == 6 * 7 and actual == expected
    assert deduplicate_within_batches(
        df.filter("id < 0"), ["code"], ["at", "id"]
    ).isEmpty()


def test_republished_readings_are_deduplicated_before_repartitioning(
    spark, monkeypatch
):
    # The readings are synthetic.
    readings_df = spark.range(0, 4000, 1, 2).selectExpr(
        "id AS reading_id",
        "'75056' AS ninsee",
        "concat('0', 1 + id % 2, '/03/2017') AS date_text",
        *(f"double(id) AS {outcome}" for outcome in readings.OUTCOMES),
        "timestamp_seconds(id div 10) AS received_at",
    )
    shuffled_counts = []
    monkeypatch.setattr(
        readings,
        "dealt_by",
        lambda df, *args: shuffled_counts.append(df.count()) or dealt_by(df, *args),
    )
    cleaned_df = readings.clean_readings(readings_df, tasks=3, whole_communes=True)
    assert shuffled_counts == [4 * 2] and sorted(
        row.no2 for row in cleaned_df.collect()
    ) == [3998, 3999]
