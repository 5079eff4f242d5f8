"""Flatten nested documents into one row per sentence."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chartsift.functions.dates import parse_iso_date
from chartsift.functions.tags import has_tags
from chartsift.functions.text import words
from chartsift.operators.documents import as_list, select_documents
from chartsift.operators.shaping import spread
from chartsift.schemas import NOTE_SOURCE, require_columns

# Maps sentence table columns to their source fields in ``phrases``.
_DETAIL_FIELDS = {"sentence_order": "ordre", "tagAvec": "tagAvec", "tagSans": "tagSans"}


def with_document_metadata(documents: DataFrame) -> DataFrame:
    """Flatten the type labels and add ``patient_ipp`` and ``doc_day``, where the source columns exist."""
    columns = documents.columns
    derived_cols = {
        label: expr(f"{label}.libelle")
        for label in ("type", "sousType")
        if label in columns
    }
    if "ipp" in columns:
        derived_cols["patient_ipp"] = expr("ipp")
    if "dateDebut" in columns:
        derived_cols["doc_day"] = parse_iso_date("dateDebut")
    return documents.withColumns(derived_cols)


def explode_sentences(documents: DataFrame) -> DataFrame:
    """Return one row per non-null element of ``phrases``, with or without text, keeping the document's columns.

    ``offset`` is the zero-based array index; ``sentence_order`` is the stored sequence number.
    """
    require_columns(documents, ["store_id", "phrases"], "the documents")
    return (
        with_document_metadata(spread(documents, "store_id"))
        .selectExpr("*", "posexplode(phrases) AS (offset, _phrase)")
        .where("_phrase IS NOT NULL")
        .selectExpr(
            "*",
            "_phrase.texte AS sentence",
            *[f"_phrase.{field} AS {name}" for name, field in _DETAIL_FIELDS.items()],
        )
        .withColumn("words", words("sentence"))
        .drop("phrases", "_phrase")
    )


def searchable_sentences(
    documents: DataFrame,
    tags_with: Iterable[str] = (),
    tags_free_of: Iterable[str] = (),
) -> DataFrame:
    """Return the rows of ``explode_sentences`` with non-null text and all the given ``tagAvec`` and ``tagSans`` tags.

    Only the text is exploded, and the other fields are looked up by index. This lets Spark prune
    the nested fields that a job does not use, which matters because the tags are larger than the text.
    """
    require_columns(documents, ["store_id", "phrases"], "the documents")
    fields = ("texte", *_DETAIL_FIELDS.values())
    sentences = (
        with_document_metadata(spread(documents, "store_id"))
        .selectExpr("*", *[f"phrases.{field} AS _{field}" for field in fields])
        .selectExpr("*", "posexplode(_texte) AS (offset, sentence)")
        .selectExpr(
            "*",
            *[
                f"get(_{field}, offset) AS {name}"
                for name, field in _DETAIL_FIELDS.items()
            ],
        )
        .drop("phrases", *[f"_{field}" for field in fields])
        .where("sentence IS NOT NULL")
    )
    for column, tags in (
        ("tagAvec", as_list(tags_with)),
        ("tagSans", as_list(tags_free_of)),
    ):
        if tags:
            sentences = sentences.where(has_tags(column, tags))
    return sentences.withColumn("words", words("sentence"))


def note_sentences(documents: DataFrame, tags_free_of: Iterable[str] = ()) -> DataFrame:
    """Return the searchable sentences of the clinical notes."""
    return searchable_sentences(
        select_documents(documents, sources=NOTE_SOURCE), tags_free_of=tags_free_of
    )
