"""Report what would change if the acceptance snapshot were promoted to production."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_union,
    arrays_zip,
    col,
    explode,
    inline,
    lit,
    when,
)

from chartsift.functions.codes import array_or_empty
from chartsift.operators.audit import Audit, compare_finding_counts
from chartsift.operators.documents import filter_by_values
from chartsift.operators.shaping import spread
from chartsift.operators.stays import select_stays
from chartsift.operators.table_diff import diff_rows, diff_tables, require_unique_keys
from chartsift.period import AUDIT_YEAR, Period
from chartsift.plans.reconcile.verdict import Comparison, store_comparison
from chartsift.runtime import checkpoint, resolve_output_dir
from chartsift.sources.warehouse import NEXT, Warehouse


def check_tables(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    trust_keys: bool = False,
    show_all_values: bool = False,
    output_dir: str | None = None,
) -> Comparison:
    """Compare any two tables and write their ``differences``. Passes only if there are none.

    Duplicate keys are rejected; set ``trust_keys`` to skip that scan when keys are known to be unique.
    """
    differences = diff_tables(left, right, keys, show_all_values)
    if not trust_keys:
        require_unique_keys(left, keys, "the left table")
        require_unique_keys(right, keys, "the right table")
    return store_comparison(
        differences,
        lit(True),
        f"{resolve_output_dir(left.sparkSession, 'comparison', output_dir)}/differences",
    )


def _load_comparable_snapshots(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Load both snapshots, filtering production to the subset of documents and patients in acceptance."""
    current_docs = warehouse.documents()
    next_docs = warehouse.documents(NEXT)
    shared_patient_docs = filter_by_values(
        current_docs.select("store_id", "ipp"), "ipp", next_docs
    )
    in_scope_ids = checkpoint(
        shared_patient_docs.select("store_id").union(next_docs.select("store_id"))
    )
    return filter_by_values(current_docs, "store_id", in_scope_ids), next_docs


def compare_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return unmatched columns, unmatched rows and differing cells between production (left) and acceptance (right)."""
    current_docs, next_docs = _load_comparable_snapshots(Warehouse(spark, data_dir))
    return check_tables(
        current_docs, next_docs, ["store_id"], trust_keys=True, output_dir=output_dir
    ).rows


def compare_snapshot_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diagnosis codes whose count per stay number differs between production (left) and acceptance (right).

    Stay numbers are not unique because a stay may be stored twice, so rows are compared as multisets.
    """
    current_codes, next_codes = (
        select_stays(documents).select(
            "patient_ipp", "code_visite", explode("diagcodes").alias("code")
        )
        for documents in _load_comparable_snapshots(Warehouse(spark, data_dir))
    )
    return diff_rows(current_codes, next_codes)


def compare_snapshot_findings(
    spark: SparkSession, data_dir: str, period: Period = AUDIT_YEAR
) -> DataFrame:
    """Compare production and acceptance finding counts per stay and keyword, for the patients in acceptance."""
    warehouse = Warehouse(spark, data_dir)
    dictionary = warehouse.dictionary()
    next_docs = warehouse.documents(NEXT)
    current_docs = filter_by_values(warehouse.documents(), "ipp", next_docs)
    counts = compare_finding_counts(
        current_findings=Audit(current_docs, dictionary, period).finding_counts(),
        next_findings=Audit(next_docs, dictionary, period).finding_counts(),
    )
    before = col("current_findings")
    after = col("next_findings")
    status = (
        when(before == 0, "new")
        .when(after == 0, "gone")
        .when(before == after, "same")
        .otherwise("changed")
    )
    return counts.withColumn("status", status)


def compare_snapshot_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the agreement rate between snapshots for each ``tagSans`` tag, over sentences with unchanged text.

    Documents are joined before their sentence arrays are zipped, to avoid shuffling individual sentences.
    """
    warehouse = Warehouse(spark, data_dir)

    def prepare_join_side(documents: DataFrame, prefix: str) -> DataFrame:
        sentence_arrays = documents.select(
            "store_id", "phrases.texte", "phrases.tagSans"
        )
        return spread(sentence_arrays, "store_id").toDF(
            "store_id", f"{prefix}_text", f"{prefix}_tags"
        )

    joined = prepare_join_side(warehouse.documents(), "old").join(
        prepare_join_side(warehouse.documents(NEXT), "new").hint("merge"), "store_id"
    )
    tag_set_counts = (
        joined.select(
            inline(arrays_zip("old_text", "new_text", "old_tags", "new_tags"))
        )
        .where(col("old_text") == col("new_text"))
        .groupBy(
            array_or_empty("old_tags").alias("old"),
            array_or_empty("new_tags").alias("new"),
        )
        .count()
    )
    in_old = array_contains("old", col("tag"))
    in_new = array_contains("new", col("tag"))
    cases = {
        "in_both": in_old.eqNullSafe(in_new),
        "current_only": ~in_new.eqNullSafe(True),
        "next_only": ~in_old.eqNullSafe(True),
    }
    return (
        tag_set_counts.withColumn(
            "tag", explode(array_compact(array_union("old", "new")))
        )
        .groupBy("tag")
        .agg(
            *[
                F.sum(when(case, col("count")).otherwise(0)).alias(name)
                for name, case in cases.items()
            ]
        )
        .withColumn("agreement", col("in_both") / sum(map(col, cases)))
    )
