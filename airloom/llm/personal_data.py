"""PII detection and redaction: generators produce candidate spans, and gradient-boosted trees classify them.

The trees are trained with Spark ML and then compiled into a single SQL expression, so detection uses only built-in
functions and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, desc, expr, greatest, lag, lit

from airloom.functions.seeded import seeded_fold
from airloom.functions.sql import double_literal, text
from airloom.llm.documents import bounded_sample
from airloom.llm.spans import (
    FEATURE_VECTOR,
    FEATURES,
    bind_variable,
    prefix_scan_sql,
    with_candidates,
)
from airloom.models.trees import Tree, read_trees, ensemble_sum_sql
from airloom.workspace import materialize


@dataclass(frozen=True)
class SpanModel:
    """A span classifier: a tree ensemble, a linear calibration to log odds, and a probability threshold per kind.

    Without thresholds, as in an unfitted model, it accepts only spans that pass format validation (``proven``).
    """

    trees: tuple[Tree, ...] = ()
    slope: float = 1.0
    intercept: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        annotated: DataFrame,
        min_precision: float = 0.95,
        max_texts: int = 50_000,
        n_trees: int = 16,
        depth: int = 5,
        seed: int = 0,
    ) -> SpanModel:
        """Train on ``text`` and its ground-truth ``spans``, an array of ``kind``, ``start`` and ``end``.

        Uses a seeded sample of at most ``max_texts`` texts. Two thirds train the trees. The rest calibrate the
        scores (Platt 1999) and set each kind's threshold to the lowest value, at least 0.5, that achieves
        ``min_precision``. A kind that never achieves it is never accepted. Returns an unfitted model unless both
        splits contain positive and negative examples.
        """
        examples = materialize(
            _build_training_examples(
                bounded_sample(annotated, max_texts, seed, "text"), seed
            )
        )
        if examples.select("calibrates", "label").distinct().count() < 4:
            return cls()
        train_df = examples.filter("NOT calibrates").select(
            "label", array_to_vector("x").alias("features")
        )
        gbt = GBTClassifier(
            maxIter=n_trees,
            maxDepth=depth,
            stepSize=0.3,
            minInstancesPerNode=5,
            seed=seed,
        )
        model = cls(tuple(read_trees(annotated.sparkSession, gbt.fit(train_df))))

        scored = materialize(
            examples.filter("calibrates").selectExpr(
                "kind", "label", f"{model._sum} AS score"
            )
        )
        calibration_df = scored.select(
            "label", array_to_vector(array("score")).alias("features")
        )
        calibrator = LogisticRegression(regParam=1e-3, maxIter=20, tol=1e-4).fit(
            calibration_df
        )
        model = replace(
            model,
            slope=float(calibrator.coefficients[0]),
            intercept=calibrator.intercept,
        )
        thresholds = (
            scored.withColumn("p", expr(model._probability("score")))
            .withColumn(
                "precision",
                avg("label").over(Window.partitionBy("kind").orderBy(desc("p"))),
            )
            .withColumn(
                "next_p",
                lag("p", default=0.0).over(Window.partitionBy("kind").orderBy("p")),
            )
            .filter((col("p") >= 0.5) & (col("precision") >= min_precision))
            .groupBy("kind")
            .agg(greatest(F.min((col("p") + col("next_p")) / 2), lit(0.5)))
        )
        return replace(model, thresholds=dict(sorted(thresholds.collect())))

    def find(self, docs: DataFrame) -> DataFrame:
        """Add ``spans``: an array of ``kind``, ``start``, ``end``, ``proven`` and ``probability``, sorted by start.

        Format-validated (``proven``) spans are always kept: well-formed emails, IPv4 addresses, card numbers that
        pass the Luhn check, and international phone numbers. Any other span is kept if it meets its kind's
        threshold and is not contained in another kept span. Spans with identical offsets are ranked by ``proven``,
        then probability, then kind name.

        Null or empty text has no spans, and long texts are not truncated. Duplicate rows get the same spans, and
        empty input returns no rows. Other columns pass through, including nulls, unless their names collide with
        an output column.
        """
        probability_sql = bind_variable(
            "span",
            "proposal.span",
            bind_variable("x", FEATURE_VECTOR, self._probability(self._sum)),
        )
        scored_sql = (
            "transform(spans, proposal -> struct(proposal.span.start, -proposal.span.end AS minus_end, "
            f"NOT proposal.proven AS unproven, -IF(proposal.proven, 1D, {probability_sql}) AS minus_p, proposal.span.kind))"
        )
        threshold_checks = [
            f"s.kind = {text(kind)} AND -s.minus_p >= {double_literal(threshold)}"
            for kind, threshold in self.thresholds.items()
        ]
        accepted_sql = f"sort_array(filter({scored_sql}, s -> {' OR '.join(['NOT s.unproven', *threshold_checks])}))"
        sorted_sql = (
            f"transform({accepted_sql}, s -> "
            "struct(s.kind, s.start, -s.minus_end AS end, NOT s.unproven AS proven, -s.minus_p AS probability))"
        )
        outermost_sql = _bind_running_max_end(
            "filter(spans, (s, i) -> s.proven OR s.end > reach[i])"
        )
        candidates = with_candidates(docs, "spans")
        return candidates.withColumn("spans", expr(sorted_sql)).withColumn(
            "spans", expr(outermost_sql)
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Add ``spans`` as in ``find``, and ``redacted``: the text with each span replaced by a tag like ``[EMAIL]``.

        Overlapping spans are merged under the first span's tag. Null text stays null.
        """

        def substring_sql(start: str, end: str) -> str:
            # UTF-32 is fixed-width, so it can be sliced by offset without scanning from the start of the text.
            return f"decode(concat(X'0000FEFF', substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))), 'UTF-32')"

        segment_sql = f"IF(s.start < reach[i], '', concat({substring_sql('reach[i]', 's.start')}, '[', upper(s.kind), ']'))"
        tail_sql = substring_sql("reach[size(spans)]", "length(text)")
        concat_sql = _bind_running_max_end(
            f"concat(array_join(transform(spans, (s, i) -> {segment_sql}), ''), {tail_sql})"
        )
        redacted_sql = bind_variable("wide", "encode(text, 'UTF-32')", concat_sql)
        return self.find(docs).withColumn(
            "redacted", expr(f"IF(size(spans) = 0, text, {redacted_sql})")
        )

    @property
    def _sum(self) -> str:
        return ensemble_sum_sql(self.trees, [f"x[{i}]" for i in range(len(FEATURES))])

    def _probability(self, score_sql: str) -> str:
        return f"(1 / (1 + exp(-({double_literal(self.slope)} * {score_sql} + {double_literal(self.intercept)}))))"


def _bind_running_max_end(body: str) -> str:
    """Wrap the SQL ``body`` so that ``reach[i]`` is the maximum end offset of the first ``i`` spans."""
    ends_sql = "concat(array(0), transform(spans, s -> s.end))"
    return bind_variable(
        "ends",
        ends_sql,
        bind_variable("reach", prefix_scan_sql("ends", "greatest"), body),
    )


def _build_training_examples(annotated: DataFrame, seed: int) -> DataFrame:
    """Return the candidates that are not ``proven``, labelled positive if they exactly match an annotated span."""
    texts = annotated.select(
        "text", "spans", (seeded_fold(seed + 1, 3, "text") == 0).alias("calibrates")
    )
    candidates = with_candidates(texts, "proposals").selectExpr(
        "spans", "calibrates", "inline_outer(proposals)"
    )
    is_match_sql = "exists(spans, s -> s.kind = span.kind AND s.start = span.start AND s.end = span.end)"
    return candidates.filter("proven <=> false").selectExpr(
        "calibrates",
        "span.kind",
        f"double({is_match_sql} <=> true) AS label",
        f"{FEATURE_VECTOR} AS x",
    )
