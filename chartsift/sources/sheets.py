"""Read workbook sheets into a DataFrame with one row per cell.

A cell has ``path``, ``sheet``, ``row_number``, ``column_name`` and a ``text`` or a ``number``; empty
cells are omitted. Row 0 is the header. Each sheet also has a summary row with a null column name that
holds the number of data rows.
"""

from __future__ import annotations

import hashlib
import io
import json
import re
import sys
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, islice
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from chartsift.runtime import checkpoint
from chartsift.sources.trees import FileTree

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORKBOOK_SUFFIX = ".xlsx"

_CELL_FIELDS = {
    "sheet_number": "int",
    "sheet": "string",
    "row_number": "int",
    "column_number": "int",
    "column_name": "string",
    "text": "string",
    "number": "double",
}
_CELL_BATCH_SCHEMA = pa.schema({"cells": pa.string(), "digest": pa.string()})
_CELLS_PER_BATCH = 5000

# The row number (0 for the header) and the row's values keyed by column number.
_Row = tuple[int, dict[int, str | float]]


def _cells(rows: Iterable[_Row]) -> Iterator[tuple]:
    columns, row_number = {}, 0
    for row_number, values in rows:
        if row_number == 0:
            columns = dict(
                sorted(
                    {
                        str(name): column for column, name in reversed(values.items())
                    }.items()
                )
            )
        for name, column in columns.items():
            if (value := values.get(column, "")) != "" or row_number == 0:
                yield row_number, column, name, *(
                    (value, None) if isinstance(value, str) else (None, value)
                )
    yield row_number, None, None, None, None


def _iter_xml_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[Element]:
    """Yield the elements with the given tag from a workbook part, clearing each after use."""
    with archive.open(part[1:] if part.startswith("/") else f"xl/{part}") as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _qualify_tag(element: Element, name: str) -> str:
    """Qualify a tag name with the element's namespace. A wildcard namespace search is several times slower."""
    return element.tag[: element.tag.find("}") + 1] + name


def _text(element: Element) -> str:
    raw_text = "".join(
        run.findtext(_qualify_tag(element, "t"), "")
        for run in (element, *element.findall(_qualify_tag(element, "r")))
    )
    return re.sub(
        "_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), raw_text
    )


def _parse_cell_value(
    cell: Element, shared_strings: list[str], value_tag: str, inline_tag: str
) -> str | float:
    cell_type = cell.get("t")
    raw = cell.findtext(value_tag)
    inline = cell.find(inline_tag)
    if inline is not None:
        return _text(inline)
    if not raw or cell_type == "e":
        return ""
    # Adding zero normalizes -0.0 to 0.0, so equal values serialize identically.
    return (
        shared_strings[int(raw)]
        if cell_type == "s"
        else raw if cell_type in ("str", "d") else float(raw) + 0
    )


def _iter_sheet_rows(
    rows: Iterable[Element], shared_strings: list[str]
) -> Iterator[_Row]:
    row_number, column_numbers = 0, {}
    for row in rows:
        row_number = int(row.get("r", row_number + 1))
        column = 0
        values = {}
        value_tag = _qualify_tag(row, "v")
        inline_tag = _qualify_tag(row, "is")
        for cell in row.findall(_qualify_tag(row, "c")):
            if (
                letters := cell.get("r", "").rstrip("0123456789")
            ) not in column_numbers:
                column_numbers[letters] = reduce(
                    lambda acc, letter: acc * 26 + ord(letter) - ord("A") + 1,
                    letters,
                    0,
                )
            column = column_numbers[letters] or column + 1
            if (
                value := _parse_cell_value(cell, shared_strings, value_tag, inline_tag)
            ) != "":
                values[column] = value
        if values:
            yield row_number - 1, values


def _iter_workbook_cells(file: BinaryIO) -> Iterator[tuple]:
    with zipfile.ZipFile(file) as archive:
        has_strings = "xl/sharedStrings.xml" in archive.namelist()
        shared_strings = (
            list(map(_text, _iter_xml_elements(archive, "sharedStrings.xml", "si")))
            if has_strings
            else []
        )
        relationships = _iter_xml_elements(
            archive, "_rels/workbook.xml.rels", "Relationship"
        )
        parts = {rel.get("Id"): rel.attrib["Target"] for rel in relationships}
        for sheet_number, sheet in enumerate(
            _iter_xml_elements(archive, "workbook.xml", "sheet")
        ):
            part = parts[
                next(
                    (value for key, value in sheet.items() if key.endswith("}id")), None
                )
            ]
            for cell in _cells(
                _iter_sheet_rows(
                    _iter_xml_elements(archive, part, "row"), shared_strings
                )
            ):
                yield sheet_number, sheet.attrib["name"], *cell


def _iter_cell_batches(file: BinaryIO, with_cells: bool) -> Iterator[tuple]:
    """Yield a workbook's cells as JSON batches, then its digest (null if the file is not a valid workbook)."""
    # Read outside the try block so storage errors fail the task. Later errors indicate invalid content.
    buffer, digests = io.BytesIO(file.read()), {}
    try:
        for sheet, cells in groupby(_iter_workbook_cells(buffer), lambda cell: cell[1]):
            header_hash, values_hash = hashlib.sha256(), hashlib.sha256()
            while batch := list(islice(cells, _CELLS_PER_BATCH)):
                header_hash.update(
                    "".join(
                        f"{name!r},"
                        for _, _, row, _, name, *_ in batch
                        if name and not row
                    ).encode()
                )
                values_hash.update(
                    json.dumps(
                        [(row, *value) for _, _, row, _, *value in batch if row]
                    ).encode()
                )
                if with_cells:
                    yield json.dumps(batch, separators=",:"), None
            digests[sheet] = {
                "columns": header_hash.hexdigest(),
                "values": values_hash.hexdigest(),
            }
    except MemoryError:
        raise
    except Exception:
        yield None, None
    else:
        yield None, json.dumps(digests, sort_keys=True)


def compute_workbook_digests(workbooks: FileTree) -> DataFrame:
    """Return each workbook's ``digest``, or null if the file is not a valid workbook.

    The digest is a JSON object with per-sheet hashes of the ``columns`` and ``values``, however they are stored.
    """
    return workbooks.scan(
        partial(_iter_cell_batches, with_cells=False), _CELL_BATCH_SCHEMA
    ).drop("cells")


@dataclass(frozen=True)
class Workbooks:
    """Parsed workbooks whose cells stay serialized as JSON batches until requested."""

    parcels: DataFrame

    def digests(self) -> DataFrame:
        """Return the same rows as ``compute_workbook_digests``."""
        return self.parcels.where("cells IS NULL").select("path", "digest")

    def cells(self, paths: DataFrame | None = None) -> DataFrame:
        """Return the cells, optionally filtered to ``paths``.

        Formulas yield their cached result, dates and booleans yield a number, and error cells are omitted.
        """
        batches_df = (
            self.parcels
            if paths is None
            else self.parcels.join(paths, "path", "left_semi")
        )
        fields = [
            f"try_cast(cell[{i}] AS {dtype}) AS {name}"
            for i, (name, dtype) in enumerate(_CELL_FIELDS.items())
        ]
        exploded_df = batches_df.selectExpr(
            "path", "explode(from_json(cells, 'array<array<string>>')) AS cell"
        )
        return exploded_df.selectExpr("path", *fields)


def read_workbooks(*trees: FileTree) -> list[Workbooks]:
    """Parse every file in the given trees once, in a single job."""
    read = partial(_iter_cell_batches, with_cells=True)
    parsed_dfs = [
        tree.scan(read, _CELL_BATCH_SCHEMA).withColumn("tree", lit(i))
        for i, tree in enumerate(trees)
    ]
    batches_df = checkpoint(reduce(DataFrame.union, parsed_dfs))
    return [Workbooks(batches_df.where(col("tree") == i)) for i in range(len(trees))]
