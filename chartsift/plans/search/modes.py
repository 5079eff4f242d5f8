"""Advanced note search modes: phrase, proximity, prefix, fuzzy, rule-based, synonym and normalized matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, lit

from chartsift.operators import fuzzy, matching, rules
from chartsift.operators.sentences import note_sentences
from chartsift.operators.synonym_lattice import match_synonym_lattice
from chartsift.runtime import resolve_output_dir
from chartsift.sources.files import store
from chartsift.sources.warehouse import DICTIONARY, RULES, SYNONYMS, Warehouse


def _load_sentences_and_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[DataFrame, DataFrame]:
    warehouse = Warehouse(spark, data_dir)
    return note_sentences(warehouse.documents()), warehouse.table(table_name)


def match_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentences containing an exact match for each phrase in the rule table."""
    sentences, rule_table = _load_sentences_and_table(spark, data_dir, RULES)
    phrases = rule_table.where(col("kind") == "phrase").select(
        col("value").alias("phrase")
    )
    return matching.match_phrases(sentences, phrases).select(
        "phrase", "store_id", "offset", "sentence"
    )


def match_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentences matching each proximity phrase in the rule table within its allowed distance (slop)."""
    sentences, rule_table = _load_sentences_and_table(spark, data_dir, RULES)
    proximity_rules = rule_table.where(
        (col("kind") == "phrase") & (col("distance") > 0)
    )
    matched = matching.match_near(
        sentences, proximity_rules.select(col("value").alias("phrase"), "distance")
    )
    return matched.select(
        "phrase", "distance", "store_id", "offset", "moves", "sentence"
    )


def match_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentences with a word starting with each non-negated prefix in the rule table."""
    sentences, rule_table = _load_sentences_and_table(spark, data_dir, RULES)
    prefix_rules = rule_table.where(
        (col("kind") == "prefix") & ~col("negated").eqNullSafe(True)
    )
    matched = matching.match_prefixes(
        sentences, prefix_rules.select(col("value").alias("prefix"))
    )
    return matched.select("prefix", "store_id", "offset", "matched_word", "sentence")


def match_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentences matching each fuzzy term in the rule table within its maximum edit distance."""
    sentences, rule_table = _load_sentences_and_table(spark, data_dir, RULES)
    terms = (
        rule_table.where(col("kind") == "fuzzy")
        .select("value", "distance")
        .toDF("term", "max_edits")
    )
    matched = fuzzy.match_fuzzy_terms(sentences, terms)
    return matched.select(
        "term", "max_edits", "store_id", "offset", "matched_word", "edits", "sentence"
    )


def match_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentences matching each keyword defined in the rule table."""
    sentences, rule_table = _load_sentences_and_table(spark, data_dir, RULES)
    return rules.match_rule_table(sentences, rule_table).select(
        "keyword", "store_id", "offset", "sentence"
    )


def match_query_strings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match dictionary keywords as query strings. Malformed queries are written to ``set_aside``."""
    sentences, keywords = _load_sentences_and_table(spark, data_dir, DICTIONARY)
    queries = rules.parse_queries(keywords)
    store(
        queries.select("keyword", "reason").dropna(),
        f"{resolve_output_dir(spark, 'search', output_dir)}/set_aside",
    )
    return rules.match_queries(sentences, queries).select(
        "keyword", "store_id", "offset", "sentence"
    )


def match_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match dictionary keywords with synonym expansion."""
    sentences, keywords = _load_sentences_and_table(spark, data_dir, DICTIONARY)
    matched = matching.match_with_synonyms(
        sentences, keywords, Warehouse(spark, data_dir).table(SYNONYMS)
    )
    return matched.select("keyword", "store_id", "offset", "by_synonym", "sentence")


def match_synonyms_within_keywords(
    spark: SparkSession,
    data_dir: str,
    suffixes: Sequence[str] = (" de grade 3", " de grade 4"),
) -> DataFrame:
    """Match dictionary keywords extended with severity suffixes, allowing synonyms for any part of the phrase."""
    sentences, keywords = _load_sentences_and_table(spark, data_dir, DICTIONARY)
    with_suffixes = matching.select_plain_keywords(keywords).select(
        "keyword", explode(lit(list(suffixes))).alias("ending")
    )
    extended_keywords = with_suffixes.select(
        concat("keyword", "ending").alias("keyword")
    )
    matched = match_synonym_lattice(
        sentences, extended_keywords, Warehouse(spark, data_dir).table(SYNONYMS)
    )
    return matched.select("keyword", "store_id", "offset", "replacements", "sentence")


def match_ignoring_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match dictionary keywords with accent folding, flagging the matches that depend on it."""
    matched = matching.match_unaccented(
        *_load_sentences_and_table(spark, data_dir, DICTIONARY)
    )
    return matched.select("keyword", "store_id", "offset", "only_folded", "sentence")


def match_inflected_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match dictionary keywords ignoring plurals, feminine forms and stop words, flagging the additional matches."""
    matched = matching.match_inflected(
        *_load_sentences_and_table(spark, data_dir, DICTIONARY)
    )
    return matched.select("keyword", "store_id", "offset", "only_inflected", "sentence")
