"""Word and phrase statistics from the notes, used to write and extend keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    length,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    spark_partition_id,
    struct,
    substring_index,
    transform,
    when,
)

from chartsift.functions.tags import AFFIRMING_TAGS
from chartsift.functions.text import words
from chartsift.operators.audit import select_candidate_notes
from chartsift.operators.documents import select_documents
from chartsift.operators.fuzzy import cluster_spelling_variants
from chartsift.operators.joins import join_lookup, with_group_aggregates
from chartsift.operators.ranking import top_n_per_group
from chartsift.operators.sentences import note_sentences, searchable_sentences
from chartsift.operators.shaping import (
    with_columns_no_inline,
    repartition_for_fan_out,
    spread,
)
from chartsift.operators.stay_words import (
    category_counts,
    explode_words,
    stays_with_categories,
    word_category_counts,
    collect_stay_words,
)
from chartsift.period import AUDIT_YEAR, Period
from chartsift.runtime import checkpoint
from chartsift.schemas import NOTE_SOURCE
from chartsift.sources.warehouse import Warehouse

# Sketches are merged in this many groups first, so that no task has to read one from every other task.
_SKETCH_GROUPS = 256

# Target batch size. Patients with more notes than this are split across several batches.
_NOTES_PER_BATCH = 256
# Stored text expands severalfold in memory, so use this many tasks per input split.
_TASKS_PER_SPLIT = 4


def _batch_notes_by_patient(notes: DataFrame, num_partitions: int) -> DataFrame:
    """Collect texts into ``notes`` arrays by ``ipp``. ``whole`` is true if a batch has all of the patient's notes.

    Patients with many notes, and notes without a patient, are salted across batches and tasks to avoid skew.
    """
    batch_counts = (
        notes.where("ipp IS NOT NULL")
        .groupBy("ipp")
        .agg(ceil(count("*") / _NOTES_PER_BATCH).alias("bundles"))
    )
    with_batch_counts = join_lookup(
        notes,
        checkpoint(batch_counts.where("bundles > 1")),
        "ipp",
        "left",
        spread_by="store_id",
    )
    salted = with_batch_counts.selectExpr(
        "ipp",
        "IF(ipp IS NULL, xxhash64(store_id), pmod(xxhash64(store_id), bundles)) AS bundle",
        "phrases.texte",
    )
    # Repartition first to avoid map-side aggregation, where each scan task would buffer and sort all its text.
    batches = salted.repartition(num_partitions, "ipp", "bundle").groupBy(
        "ipp", "bundle"
    )
    return batches.agg(collect_list("texte").alias("notes")).selectExpr(
        "ipp", "bundle IS NULL AS whole", "notes"
    )


def note_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occurrence, sentence, document and patient counts of every word in the notes.

    Each patient's notes are collected into one row, where words are deduplicated per sentence, note and
    patient. Tasks can then aggregate by word rather than by word and patient. Only patients who
    span several rows need a distinct count across rows.
    """
    warehouse = Warehouse(spark, data_dir)
    dictionary = warehouse.dictionary()
    notes = spread(
        select_documents(warehouse.documents(), sources=NOTE_SOURCE), "store_id"
    )
    num_splits = notes.select("store_id").rdd.getNumPartitions()
    batches = _batch_notes_by_patient(notes, _TASKS_PER_SPLIT * max(num_splits, 1))
    tokenized = with_columns_no_inline(
        batches,
        lists=transform(
            "notes", lambda note: transform(note, lambda text: words(text))
        ),
    )
    tokenized = with_columns_no_inline(
        tokenized,
        by_note=flatten(transform("lists", lambda note: array_distinct(flatten(note)))),
    )
    words_by_level = {
        "occurrences": flatten(flatten("lists")),
        "sentences": flatten(
            transform(flatten("lists"), lambda sentence: array_distinct(sentence))
        ),
        "documents": col("by_note"),
        "patients": array_distinct("by_note"),
    }
    is_level = {
        name: col("level") == index for index, name in enumerate(words_by_level)
    }
    is_patient = is_level.pop("patients")
    is_single_batch = col("whole")
    patient_count = count_if(is_patient & is_single_batch) + count_distinct(
        when(is_patient & ~is_single_batch, col("ipp"))
    )
    counts = (
        tokenized.select(
            "ipp",
            "whole",
            posexplode(array(*words_by_level.values())).alias("level", "listed"),
        )
        .select("ipp", "whole", "level", explode("listed").alias("word"))
        .groupBy("word")
        .agg(
            *[count_if(condition).alias(name) for name, condition in is_level.items()],
            patient_count.alias("patients"),
        )
    )
    dictionary_words = dictionary.lookup(
        dictionary.known_words.withColumn("in_dictionary", lit(True))
    )
    return counts.join(dictionary_words, "word", "left").fillna(
        {"in_dictionary": False}
    )


def approx_frequent_word_pairs(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find the bigrams with a relative frequency of at least ``1 / one_in``.

    A frequent-items sketch finds them in one pass without shuffling the bigrams. It tracks enough
    items to guarantee an error below 25% of the threshold, so a cutoff at 75% of the threshold
    returns every frequent bigram and none below 50% of it.
    """
    bigrams = (
        note_sentences(Warehouse(spark, data_dir).documents())
        .select("words", posexplode_outer("words").alias("at", "word"))
        .where(col("at") > 0)
        .select(concat_ws(" ", get("words", col("at") - 1), "word").alias("pair"))
    )
    max_tracked = 12 * one_in
    # Group by a constant so that the final merge skips empty partitions, for which it has no result.
    return (
        bigrams.groupBy(spark_partition_id() % _SKETCH_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(pair, {max_tracked}) AS sketch"),
            expr("count(*) AS pairs"),
        )
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            expr("sum(pairs) AS total_pairs"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {2 * one_in}))", "total_pairs"
        )
        .where(col("count") >= col("total_pairs") * 0.75 / one_in)
        .select(
            substring_index("item", " ", 1).alias("first_word"),
            substring_index("item", " ", -1).alias("second_word"),
            col("count").alias("occurrences"),
            "total_pairs",
        )
    )


def spelling_variant_groups(
    spark: SparkSession, data_dir: str, min_length: int = 6
) -> DataFrame:
    """Group words into connected components at edit distance 1, each labelled with its most frequent word."""
    word_counts = (
        note_sentences(Warehouse(spark, data_dir).documents())
        .select(explode_outer("words").alias("word"))
        .where((length("word") >= min_length) & ~col("word").rlike(r"\p{N}"))
        .groupBy("word")
        .agg(count("*").alias("occurrences"))
    )
    vocabulary = checkpoint(repartition_for_fan_out(word_counts, "word"))
    members = cluster_spelling_variants(vocabulary).join(vocabulary, "word")
    most_frequent = min_by("word", struct(-col("occurrences"), "word")).alias(
        "main_word"
    )
    labelled = with_group_aggregates(
        members,
        "component",
        most_frequent,
        count("*").alias("group_size"),
        spread_by="word",
    )
    return labelled.select("word", "occurrences", "main_word", "group_size")


def suggest_keywords(
    spark: SparkSession,
    data_dir: str,
    period: Period = AUDIT_YEAR,
    per_category: int = 5,
    min_stays: int = 3,
) -> DataFrame:
    """Suggest non-dictionary words for each billed category, ranked by the Jaccard similarity of their stays."""
    warehouse = Warehouse(spark, data_dir)
    documents = warehouse.documents()
    dictionary = warehouse.dictionary()
    stays = stays_with_categories(documents, period)
    stay_words = collect_stay_words(
        stays,
        searchable_sentences(
            select_candidate_notes(documents, period), tags_free_of=AFFIRMING_TAGS
        ),
    )
    unknown_words = explode_words(stay_words).join(
        dictionary.lookup(dictionary.known_words), "word", "left_anti"
    )
    cooccurrences = checkpoint(word_category_counts(unknown_words, min_stays))
    counts = join_lookup(
        cooccurrences, category_counts(stays), "category", "inner", spread_by="word"
    )
    scored = counts.selectExpr(
        "*", "both_stays / (category_stays + word_stays - both_stays) AS score"
    )
    top_words = top_n_per_group(
        scored, ["category"], [desc("score"), "word"], per_category, "word_rank"
    )
    return top_words.select(
        "category",
        "word",
        "word_rank",
        "category_stays",
        "word_stays",
        "both_stays",
        "score",
    )
