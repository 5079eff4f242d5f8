"""Detect and redact personally identifiable information (PII).

High-recall patterns generate overlapping candidate spans. Well-formed email addresses, IPv4 addresses,
card numbers and international phone numbers are always accepted. Boosted trees score the remaining
candidates on format and context, and a per-kind threshold calibrated on held-out examples filters them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lead, least

from chartsift.llm.frames import (
    bounded_sample,
    with_computed_columns,
    restore_columns,
    set_aside,
    checkpoint,
)
from chartsift.llm.models import fit_boosted_trees
from chartsift.llm.pii_candidates import KINDS, prefix_scan_sql, with_candidates

_KIND_NAMES = f"array({', '.join(map(repr, KINDS))})"
_CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class SpanModel:
    """A boosted-tree score as a SQL expression over a candidate ``c``, and the threshold each PII kind must exceed."""

    score: str
    thresholds: dict[str, float]

    def selects(self) -> str:
        thresholds_sql = ", ".join(
            f"{self.thresholds.get(kind, 0.0)!r}D" for kind in KINDS
        )
        return f"c.certain OR {self.score} > array({thresholds_sql})[c.kind]"


def _calibrate_thresholds(
    scored_df: DataFrame, min_probability: float
) -> dict[str, float]:
    """Return, for each kind, the score above which an isotonic fit of the labels exceeds ``min_probability``.

    This threshold maximizes the sum of ``label - min_probability`` over the scores above it. It lies
    midway between two observed scores, as close as they allow to the trees' default decision threshold of 0.
    """
    gains_df = scored_df.groupBy("kind", "score").agg(
        F.sum(col("label").cast("int") - min_probability).alias("gain")
    )
    score_window = Window.partitionBy("kind").orderBy(desc("score"))
    next_score = coalesce(
        lead("score").over(score_window), least(-col("score"), col("score") - 1e-6)
    )
    thresholds_df = gains_df.withColumns(
        {
            "total": F.sum("gain").over(score_window),
            "cut": (col("score") + next_score) / 2,
        }
    )
    best_threshold = expr(
        "IF(max(total) > 0, max_by(cut, struct(total, cut)), greatest(max(score), 0D))"
    )
    return {
        KINDS[kind]: threshold
        for kind, threshold in thresholds_df.groupBy("kind")
        .agg(best_threshold)
        .collect()
    }


def train_span_model(
    labelled_df: DataFrame,
    *,
    max_examples: int = 50_000,
    trees: int = 12,
    depth: int = 6,
    min_probability: float = 0.5,
    text: str = "text",
    spans: str = "spans",
) -> SpanModel:
    """Train on at most ``max_examples`` texts annotated with PII spans (``kind``, ``start``, ``end``).

    A quarter of the texts is held out to calibrate the thresholds; a lower ``min_probability``
    redacts more. Rows with null text or a null span list are ignored. A model trained on no examples
    selects only the spans flagged as ``certain``.
    """
    examples_df = (
        set_aside(labelled_df, text=text, truth=spans).select("text", "truth").dropna()
    )
    candidates_df = with_candidates(
        bounded_sample(examples_df, max_examples)
    ).selectExpr("*", "explode(candidates) AS c")
    label_sql = f"exists(truth, t -> t.kind <=> {_KIND_NAMES}[c.kind] AND t.start <=> c.start AND t.end <=> c.end)"
    held_out_sql = f"pmod(hash(text), {_CALIBRATION_FOLDS}) = 0 AS held_out"
    candidates_df = checkpoint(
        candidates_df.where("NOT c.certain").selectExpr(
            "c", f"{label_sql} AS label", held_out_sql
        ),
        "spans",
    )
    score_sql = fit_boosted_trees(
        candidates_df.where("NOT held_out").select("label", "c.features"),
        "c.features",
        trees,
        depth,
    )
    scored_df = candidates_df.where("held_out").selectExpr(
        "c.kind", "label", f"transform(array(c), c -> {score_sql})[0] AS score"
    )
    return SpanModel(score_sql, _calibrate_thresholds(scored_df, min_probability))


def _with_spans(df: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``chosen`` (selected spans sorted by start, longest first) and ``reach`` (the running maximum end offset)."""
    df = with_candidates(df.withColumn("text", expr("coalesce(text, '')")))
    sort_key_sql = "named_struct('start', c.start, 'order', -c.end, 'guessed', NOT c.certain, 'kind', c.kind, 'end', c.end)"
    df = with_computed_columns(
        df,
        chosen=f"sort_array(transform(filter(candidates, c -> {model.selects()}), c -> {sort_key_sql}))",
    )
    return with_computed_columns(
        df, reach=prefix_scan_sql("chosen.end", "greatest(a, b)")
    )


def detect_pii(documents: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """Add ``spans`` with ``kind``, ``start``, ``end`` and ``certain``, sorted by kind (in ``KINDS`` order), then start.

    Offsets are in code points, and ends are exclusive. All ``certain`` spans are returned, even if they
    overlap; a model-predicted span is dropped if another span contains it. Null and empty texts have
    no spans. Each row is scanned independently and in full, in O(n log n) time, with no shuffle.
    Other columns pass through unless an output column has the same name. Empty input yields empty output.
    """
    df = _with_spans(set_aside(documents, text=text), model)
    filtered_sql = "filter(chosen, (s, k) -> NOT s.guessed OR s.end > coalesce(get(reach, k - 1), 0))"
    sorted_sql = f"sort_array(transform({filtered_sql}, s -> struct(s.kind kind, s.start start, s.end end, s.guessed guessed)))"
    span_sql = f"struct({_KIND_NAMES}[s.kind] AS kind, s.start AS start, s.end AS end, NOT s.guessed AS certain)"
    return restore_columns(
        with_computed_columns(df, spans=f"transform({sorted_sql}, s -> {span_sql})"),
        documents,
        "spans",
    )


def redact(documents: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """Add ``redacted``, the text with each outermost span replaced by a placeholder such as ``[EMAIL]``. Nulls are preserved."""
    df = _with_spans(set_aside(documents, text=text, original=text), model)
    df = with_computed_columns(
        df,
        outer="filter(chosen, (s, k) -> s.end > coalesce(get(reach, k - 1), 0))",
        letters="split(IF(size(chosen) > 0, text, ''), '')",
    )
    prev_end_sql = "coalesce(get(outer, k - 1).end, 0)"
    prefix_sql = f"concat_ws('', slice(letters, {prev_end_sql} + 1, greatest(s.start - {prev_end_sql}, 0)))"
    segments_sql = f"transform(outer, (s, k) -> {prefix_sql} || '[' || upper({_KIND_NAMES}[s.kind]) || ']')"
    redacted_sql = f"IF(size(outer) = 0, original, concat_ws('', {segments_sql}, substring(text, array_max(reach) + 1)))"
    return restore_columns(df, documents, redacted=expr(redacted_sql))
