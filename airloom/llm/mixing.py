"""Mix sources to target weights with weighted fair queueing, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from airloom.functions.seeded import seeded_uniform
from airloom.llm.documents import WORD_PATTERN, document_key, fetch_documents
from airloom.operators.ordering import with_row_numbers
from airloom.workspace import materialize

# Running-sum buckets per shuffle partition. Using several reduces skew when buckets are hashed to tasks.
_BUCKETS_PER_PARTITION = 8

# Maximum number of duplicates of a row that are numbered in a single window partition.
_DUPLICATES_PER_BUCKET = 1 << 20


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, in code point order with nulls last."""
    ranked = with_row_numbers(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    cycle_idx = ((col("row_no") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source",
        get(lit([float(weight) for weight in cycle]), cycle_idx).alias("weight"),
    )


@dataclass(frozen=True)
class MixturePlan:
    """A sampling plan based only on document sizes. ``picks`` has one row per selection of a row in ``offers``."""

    docs: DataFrame
    offers: DataFrame
    picks: DataFrame

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        budget_share: float = 1.0,
        max_epochs: int = 1,
        seed: int = 0,
    ) -> MixturePlan:
        """Allocate ``budget_share`` of all words across sources by ``weights``, a table of ``source`` and ``weight``.

        Each target is capped at ``max_epochs`` times the source's word count, and the excess is redistributed.
        Each source queues its documents, reshuffled every epoch, until its target is reached. A document's virtual
        finish time is the source's cumulative word count through that document, divided by the target. All queues
        are range-sorted by that time and truncated at the budget. Every prefix of the mixture therefore preserves
        the source proportions, and each source ends within one document of its target.

        Documents are never split, and those with null text or no words are never selected. Null is a valid source,
        and a source without a weight gets no allocation. Ties are broken by id and content, so results are
        deterministic; ids may be null. Each duplicate row is a separate document and is shuffled independently.
        Empty input produces an empty mixture, and other columns are ignored.
        """
        word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
            "long"
        )
        columns = {
            "key": document_key("source"),
            "size": word_count,
            "offer": monotonically_increasing_id(),
        }
        doc_sizes = materialize(
            docs.select(
                struct("source").alias("queue"),
                *(c.alias(n) for n, c in columns.items()),
            )
        )
        source_weights = weights.groupBy(struct("source").alias("queue")).agg(
            F.sum("weight").alias("weight")
        )
        sources = materialize(
            doc_sizes.groupBy("queue")
            .agg(F.sum("size").alias("source_size"), count("*").alias("source_rows"))
            .join(source_weights, "queue", "left")
            .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
        )
        n_words, n_rows = (
            total or 0
            for total in sources.agg(F.sum("source_size"), F.sum("source_rows")).first()
        )
        budget = budget_share * n_words
        candidates = doc_sizes.join(
            _with_word_targets(sources, budget, max_epochs), "queue"
        )
        numbered = candidates.join(_number_duplicates(doc_sizes), "offer", "left")
        return cls(
            docs,
            candidates,
            _select_within_budget(
                _compute_finish_times(numbered, n_rows, seed), budget
            ),
        )

    def report(self) -> DataFrame:
        """Return each row's ``size`` in words, its source's size and ``target``, and the words ``taken`` from it."""
        selected_words = self.picks.groupBy("offer").agg(F.sum("size").alias("taken"))
        return self.offers.join(selected_words, "offer", "left").selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "queue.source",
        )

    def documents(self, position: str = "position") -> DataFrame:
        """Return the full row for each selection, adding or replacing ``position`` with its 0-based mixture index."""
        selected = self.picks.select("key", col("position").alias(position))
        return fetch_documents(self.docs, selected, document_key("source"))


def _with_word_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until the capped targets use the budget."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    rate = 0.0
    while True:
        is_capped = cap <= rate * weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_rate = (
            (budget - (capped_words or 0.0)) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return sources.withColumn("target", least(cap, rate * weight))
        rate = next_rate


def _number_duplicates(doc_sizes: DataFrame) -> DataFrame:
    """Return each ``offer`` that duplicates an earlier row, with its 1-based ``repeat_no``.

    Without this salt, all duplicates would get the same random value and land in a single task.
    """
    duplicate_keys = materialize(
        doc_sizes.groupBy("key").count().filter("count > 1").select("key")
    )
    bucketed = doc_sizes.join(duplicate_keys, "key").withColumn(
        "stretch", expr(f"offer div {_DUPLICATES_PER_BUCKET}")
    )
    numbered = _with_preceding_totals(bucketed, ["key"], ["offer"]).selectExpr(
        "offer", "rows_before AS repeat_no"
    )
    return materialize(numbered.filter("repeat_no > 0"))


def _compute_finish_times(candidates: DataFrame, n_rows: int, seed: int) -> DataFrame:
    """Return the queued documents with their virtual finish times.

    The random sort keys are uniform, so equal-width buckets split a source of any size evenly.
    """
    n_buckets = _BUCKETS_PER_PARTITION * int(
        candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_source_buckets = ceil(col("source_rows") * (n_buckets / max(n_rows, 1)))
    shuffled = (
        candidates.filter("size > 0 AND target > 0")
        .withColumn(
            "epoch", explode(expr("sequence(0, ceil(target / source_size) - 1)"))
        )
        .withColumn("draw", seeded_uniform(seed, "key", "epoch", "repeat_no"))
        .withColumn("stretch", floor(col("draw") * n_source_buckets))
    )
    return (
        _with_preceding_totals(shuffled, ["queue", "epoch"], ["draw", "key", "offer"])
        .withColumn("start", expr("epoch * source_size + size_before"))
        .filter("start < target")
        .selectExpr(
            "offer", "key", "epoch", "size", "(start + size) / target AS finish"
        )
    )


def _select_within_budget(queued: DataFrame, budget: float) -> DataFrame:
    """Select documents in finish-time order, up to the last one that fits at least halfway within the budget."""
    order = ["finish", "key", "epoch"]
    partitioned = materialize(
        queued.repartitionByRange(*order).withColumn("stretch", spark_partition_id())
    )
    selected = _with_preceding_totals(partitioned, [], order).filter(
        col("size_before") + col("size") / 2 <= budget
    )
    return selected.select("offer", "key", "size", col("rows_before").alias("position"))


def _with_preceding_totals(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``size_before`` and ``rows_before``, the exclusive running totals within each group.

    The row-level window is also partitioned by the ``stretch`` bucket, so it only holds one bucket at a time.
    """
    preceding = (Window.unboundedPreceding, -1)
    bucket_window = (
        Window.partitionBy(*group_cols).orderBy("stretch").rowsBetween(*preceding)
    )
    bucket_offsets = (
        df.groupBy(*group_cols, "stretch")
        .agg(F.sum("size").alias("carried_size"), count("*").alias("carried_rows"))
        .withColumns(
            {
                name: zeroifnull(F.sum(name).over(bucket_window))
                for name in ("carried_size", "carried_rows")
            }
        )
    )
    row_window = (
        Window.partitionBy(*group_cols, "stretch")
        .orderBy(*order)
        .rowsBetween(*preceding)
    )
    return df.join(bucket_offsets, [*group_cols, "stretch"]).withColumns(
        {
            "size_before": col("carried_size")
            + zeroifnull(F.sum("size").over(row_window)),
            "rows_before": col("carried_rows") + count("*").over(row_window),
        }
    )
