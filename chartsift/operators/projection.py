"""Select nested fields using include and exclude patterns."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

Patterns = str | Iterable[str] | None


def _compile_patterns(patterns: Patterns) -> list[re.Pattern]:
    globs = [patterns] if isinstance(patterns, str) else patterns or ()
    return [
        re.compile(".*".join(map(re.escape, pattern.split("*"))), re.DOTALL)
        for pattern in globs
    ]


def prune_schema(
    schema: StructType, include: Patterns = None, exclude: Patterns = None
) -> StructType:
    """Prune a schema to the fields that match ``include`` and do not match ``exclude``.

    A pattern matches a full dotted path, in which arrays and maps add no segment, and ``*`` matches
    any characters, including dots. A match also covers all nested fields. Without ``include``,
    every field is included. Exclusion takes precedence, and a parent left with no fields is dropped.
    """
    include_regexes = _compile_patterns(include)
    exclude_regexes = _compile_patterns(exclude)

    def prune(data_type: DataType, prefix: str, is_included: bool) -> DataType | None:
        if isinstance(data_type, ArrayType):
            element_type = prune(data_type.elementType, prefix, is_included)
            return (
                None
                if element_type is None
                else ArrayType(element_type, data_type.containsNull)
            )
        if isinstance(data_type, MapType):
            value_type = prune(data_type.valueType, prefix, is_included)
            return (
                None
                if value_type is None
                else MapType(data_type.keyType, value_type, data_type.valueContainsNull)
            )
        if not isinstance(data_type, StructType):
            return data_type if is_included else None
        fields = []
        for field in data_type:
            path = prefix + field.name
            if any(pattern.fullmatch(path) for pattern in exclude_regexes):
                continue
            pruned_type = prune(
                field.dataType,
                path + ".",
                is_included
                or any(pattern.fullmatch(path) for pattern in include_regexes),
            )
            if pruned_type is not None:
                fields.append(
                    StructField(field.name, pruned_type, field.nullable, field.metadata)
                )
        return StructType(fields) if fields else None

    return prune(schema, "", not include_regexes) or StructType()


def project_fields(
    df: DataFrame, include: Patterns = None, exclude: Patterns = None
) -> DataFrame:
    """Keep the fields that ``prune_schema`` selects. Null structs, arrays and elements stay null."""
    pruned_schema = prune_schema(df.schema, include, exclude)
    if all(field == df.schema[field.name] for field in pruned_schema):
        return df.drop(
            *[name for name in df.columns if name not in pruned_schema.names]
        )
    return df.to(pruned_schema)
