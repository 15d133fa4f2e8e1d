import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from airloom.llm.documents import assign_blocks, row_bytes, range_partition_with_salt
from tests.llm.corpora import documents, generate_text, add_conflicting_columns
from tests.support import rows, setting


def test_salted_range_partitioning_splits_skewed_key_and_preserves_order(spark):
    df = spark.range(6000, numPartitions=12).selectExpr(
        "IF(id % 2 = 0, 3000, id) AS key", "id AS origin"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        partitioned_df = range_partition_with_salt(df, "key")
        partition_stats = rows(
            partitioned_df.groupBy(spark_partition_id().alias("part")).agg(
                count("*"), F.min("key"), F.max("key")
            )
        )
    bounds = [bound for _, _, *min_max in partition_stats for bound in min_max]
    assert max(size for _, size, _, _ in partition_stats) < 1500 and bounds == sorted(
        bounds
    )
    assert rows(partitioned_df) == rows(df)


@pytest.mark.parametrize("repeated", [(7, generate_text(7, 20)), (None, None)])
def test_heavily_duplicated_row_is_spread_across_all_blocks(spark, repeated):
    docs = add_conflicting_columns(
        documents(
            spark,
            [*((n, generate_text(n, 20)) for n in range(1000)), *[repeated] * 4000],
        )
    )
    assigned_df = assign_blocks(docs, n_blocks=10, max_repeated_bytes=5000)
    block_sizes = dict(assigned_df.groupBy("block").agg(F.sum(row_bytes())).collect())
    assert sorted(block_sizes) == list(range(10)) and max(
        block_sizes.values()
    ) < 1.5 * min(block_sizes.values())
    assert rows(assigned_df.select("doc_id", "text")) == rows(
        docs.select("doc_id", "text")
    )
