"""Schema definitions. Field names match French hospital exports so that those load without renaming."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

_STRING = StringType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Schema of a document as sent by its producer. Stored documents also have a unique ``store_id``.
DOCUMENT_SCHEMA = _struct(
    id=_STRING,
    ipp=_STRING,
    source=_STRING,
    dateDebut=_STRING,
    dateFin=_STRING,
    titre=_STRING,
    service=_STRING,
    providerOrganisation=_STRING,
    type=_struct(libelle=_STRING),
    sousType=_struct(libelle=_STRING),
    phrases=ArrayType(
        _struct(
            texte=_STRING,
            type=_STRING,
            ordre=IntegerType(),
            tagAvec=ArrayType(_STRING),
            tagSans=ArrayType(_STRING),
        )
    ),
    actes=ArrayType(_struct(uri=_STRING)),
    diagnostics=ArrayType(_struct(uri=_STRING, type=_STRING)),
    texte=_STRING,
    tumeurs=ArrayType(_struct(uri=_STRING, stade=_STRING)),
    examenBiologie=ArrayType(_struct(libelle=_STRING, valeur=DoubleType())),
)

# Values of a document's ``source``.
NOTE_SOURCE = "CR"
TUMOUR_FORM_SOURCE = "Fiche tumeur"
STAY_SOURCE = "PMSI"

# Tombstone column: true when a change is a delete rather than an upsert.
DELETED_COLUMN = "_deleted"


def require_columns(df: DataFrame, columns: Iterable[str], input_name: str) -> None:
    """Raise ``ValueError`` if any of ``columns`` is missing, naming the input and every missing column."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"missing column(s) in {input_name}: {', '.join(missing)}")


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark does not treat dots as nested field access."""
    return "`" + name.replace("`", "``") + "`"
