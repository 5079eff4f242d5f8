"""Persisted note word counts, updated incrementally from the change feed to avoid re-tokenizing the archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    explode,
    expr,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from chartsift.functions.text import words
from chartsift.operators.audit import Audit
from chartsift.operators.changes import apply_changes, get_latest_changes, parse_changes
from chartsift.operators.documents import filter_by_values, select_documents
from chartsift.operators.fuzzy import expand_terms
from chartsift.operators.layout import prune_by_range
from chartsift.operators.shaping import with_columns_no_inline, spread
from chartsift.period import AUDIT_YEAR, Period
from chartsift.plans.audit.reports import audit_with_rules
from chartsift.runtime import checkpoint, resolve_output_dir
from chartsift.schemas import DELETED_COLUMN, NOTE_SOURCE
from chartsift.sources.keyed_table import KeyedTable
from chartsift.sources.warehouse import FEED, RULES, Warehouse

_COUNT_COLUMNS = ("occurrences", "documents")


def _note_words() -> Column:
    """Tokenize all of a document's sentences. Documents other than notes yield no words."""
    return words(when(col("source") == NOTE_SOURCE, array_join("phrases.texte", " ")))


def _signed_counts(notes: DataFrame) -> DataFrame:
    """Count ``occurrences`` and ``documents`` per ``word`` in the ``words`` arrays, weighting each row by ``sign``."""
    word_lists = notes.selectExpr(
        "sign", "posexplode(array(words, array_distinct(words))) AS (level, listed)"
    )
    sums = [
        expr(f"sum(IF(level = {level}, sign, 0)) AS {name}")
        for level, name in enumerate(_COUNT_COLUMNS)
    ]
    return (
        word_lists.selectExpr("sign", "level", "explode(listed) AS word")
        .groupBy("word")
        .agg(*sums)
    )


class StoredVocabulary:
    """A directory holding the notes' word ``counts`` and a ``journal`` of changed documents.

    The journal is a write-ahead log: an update first records each document's old and new words, then
    applies the count deltas under the same version. An interrupted update is completed by the next one.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.counts = KeyedTable(spark, f"{folder}/counts", ["word"])
        self.journal = KeyedTable(spark, f"{folder}/journal", ["store_id"])
        self.expansions = KeyedTable(
            spark, f"{folder}/expansions", ["term", "max_edits"]
        )

    def start_from(self, documents: DataFrame) -> None:
        """Initialize the word counts from a full collection, unless they already exist."""
        if not self.counts.exists():
            notes = spread(select_documents(documents, sources=NOTE_SOURCE), "store_id")
            self.counts.replace(
                _signed_counts(
                    with_columns_no_inline(notes, words=_note_words(), sign=lit(1))
                )
            )

    def apply(self, documents: DataFrame, latest_changes: DataFrame) -> None:
        """Update the counts from ``get_latest_changes`` output. ``documents`` is the initially counted collection.

        Only changed documents are tokenized. A change is ignored unless it is newer than the last one applied
        to its document, so a feed can be replayed or delivered in out-of-order batches.
        """
        self._catch_up()
        pending = latest_changes.select("store_id", "seq", _note_words().alias("words"))
        if self.journal.exists():
            prior_entries = filter_by_values(
                self.journal.read(), "store_id", latest_changes
            )
            pending = pending.join(
                prior_entries.selectExpr("store_id", "seq AS applied", "words AS lost"),
                "store_id",
                "left",
            )
            pending = pending.where("applied IS NULL OR seq > applied")
        else:
            pending = pending.withColumn("lost", lit(None).cast("array<string>"))
        if (pending := checkpoint(pending)).isEmpty():
            return
        lookup_ids = pending.where("lost IS NULL").select("store_id")
        base_documents = filter_by_values(
            prune_by_range(documents, "store_id", lookup_ids), "store_id", lookup_ids
        )
        entries = pending.join(
            base_documents.select("store_id", _note_words().alias("counted")),
            "store_id",
            "left",
        )
        version = self.counts.version + 1
        old_words_expr = "coalesce(lost, counted) AS lost"
        self.journal.apply(
            entries.selectExpr(
                "store_id", "seq", "words", old_words_expr, f"{version}L AS update"
            ),
            version,
        )
        self._catch_up()

    def _catch_up(self) -> None:
        if (version := self.journal.version) <= self.counts.version:
            return
        entries = self.journal.read().where(col("update") == version)
        deltas = _signed_counts(
            entries.selectExpr("stack(2, 1, words, -1, lost) AS (sign, words)")
        )
        deltas = checkpoint(deltas.where("occurrences != 0 OR documents != 0"))
        combined = filter_by_values(self.counts.read(), "word", deltas).unionByName(
            deltas
        )
        totals = combined.groupBy("word").agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        )
        self.counts.apply(
            totals.withColumn(DELETED_COLUMN, col("occurrences") == 0), version
        )

    def compact(self) -> None:
        """Compact accumulated updates into full snapshots to keep reads fast."""
        self._catch_up()
        for table in filter(KeyedTable.exists, (self.counts, self.journal)):
            table.compact()

    def known_words(self) -> DataFrame:
        """Return the stored words, for use as an audit's or matcher's ``vocabulary`` instead of all note sentences."""
        return self.counts.read().select(array("word").alias("words"))

    def expand(self, terms: DataFrame) -> DataFrame:
        """Store and return the current ``expansions`` of each ``term`` within its ``max_edits``."""
        self.expansions.replace(
            expand_terms(self.known_words(), terms).drop("fuzzy_word")
        )
        return self.expansions.read()


def _refresh_stored_vocabulary(
    warehouse: Warehouse, folder: str
) -> tuple[StoredVocabulary, DataFrame]:
    vocabulary = StoredVocabulary(warehouse.spark, folder)
    latest_changes = checkpoint(
        get_latest_changes(parse_changes(spread(warehouse.table(FEED), "seq")))
    )
    vocabulary.start_from(warehouse.documents())
    vocabulary.apply(warehouse.documents(), latest_changes)
    return vocabulary, latest_changes


def refresh_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change feed to a ``StoredVocabulary`` and return each word's counts before and after.

    ``fuzzy_terms`` lists the fuzzy terms in the rule table that now expand to the word.
    """
    warehouse = Warehouse(spark, data_dir)
    vocabulary, _ = _refresh_stored_vocabulary(
        warehouse, resolve_output_dir(spark, "vocabulary", output_dir)
    )
    terms = (
        warehouse.table(RULES)
        .where(col("kind") == "fuzzy")
        .selectExpr("value AS term", "distance AS max_edits")
    )
    expansions = vocabulary.expand(terms).select(
        "term", explode("expansions").alias("word")
    )
    before, after = (
        vocabulary.counts.read(with_changes=phase == "after").withColumnsRenamed(
            {n: f"{n}_{phase}" for n in _COUNT_COLUMNS}
        )
        for phase in ("before", "after")
    )
    count_columns = [
        f"{name}_{phase}" for name in _COUNT_COLUMNS for phase in ("before", "after")
    ]
    return (
        before.unionByName(after, allowMissingColumns=True)
        .unionByName(expansions, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            *[zeroifnull(F.sum(name)).alias(name) for name in count_columns],
            sort_array(collect_set("term")).alias("fuzzy_terms"),
        )
    )


def audit_with_stored_vocabulary(
    spark: SparkSession,
    data_dir: str,
    period: Period = AUDIT_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply the change feed and run the rule-based audit, expanding fuzzy terms from the stored vocabulary.

    Given the ``output_dir`` of an earlier refresh, only changed notes and those of audited stays are tokenized.
    """
    warehouse = Warehouse(spark, data_dir)
    folder = resolve_output_dir(spark, "vocabulary", output_dir)
    vocabulary, latest_changes = _refresh_stored_vocabulary(warehouse, folder)
    audit = Audit(
        apply_changes(warehouse.documents(), latest_changes),
        warehouse.dictionary(),
        period,
    )
    return audit_with_rules(
        audit, warehouse.table(RULES), folder, vocabulary.known_words()
    )
