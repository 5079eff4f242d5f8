"""Compare a delivered directory tree against the expected one.

Files are first joined on path and compared by content digest. Only those whose digests differ are
re-read and joined in full, so a matching delivery shuffles only its digests.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from chartsift.operators import delimited_diff, file_diff
from chartsift.operators.file_diff import is_table, is_workbook
from chartsift.operators.joins import broadcast_if_small, fits_broadcast
from chartsift.operators.sheet_diff import diff_sheets, sheet_status, union_by_name
from chartsift.plans.reconcile.verdict import Comparison, store_comparison
from chartsift.runtime import checkpoint, resolve_output_dir
from chartsift.sources.delimited_files import DelimitedFiles
from chartsift.sources.files import decode_files, store
from chartsift.sources.ranges import RANGE_BYTES, TextRanges
from chartsift.sources.sheets import (
    WORKBOOK_SUFFIX,
    Workbooks,
    read_workbooks,
    compute_workbook_digests,
)
from chartsift.sources.tree_writer import STATUS_WRITTEN, write_text_tree
from chartsift.sources.trees import FileTree
from chartsift.sources.warehouse import FILES, WORKBOOKS, Warehouse

# Path prefixes of the two trees in the warehouse file tables.
EXPECTED_TREE = "expected/"
ACTUAL_TREE = "actual/"


@dataclass(frozen=True)
class Delivery:
    """A pair of expected and delivered file trees. Files found only in the delivered tree are ignored."""

    expected: FileTree
    actual: FileTree

    @classmethod
    def stored(cls, files: DataFrame) -> Delivery:
        return cls(
            FileTree.stored(files, EXPECTED_TREE), FileTree.stored(files, ACTUAL_TREE)
        )

    def __iter__(self) -> Iterator[FileTree]:
        return iter((self.expected, self.actual))

    def where(self, condition: Column) -> Delivery:
        return Delivery(*[tree.where(condition) for tree in self])

    def only(self, paths: DataFrame, small: bool) -> Delivery:
        return Delivery(*[tree.only(paths, small) for tree in self])

    def sift(
        self, digests: Iterable[DataFrame] | None = None
    ) -> tuple[DataFrame, Delivery]:
        """Return the ``file_diff.compare_digests`` rows and the unresolved files. Uses text digests by default."""
        digest_results, unresolved_paths, small = _resolve_by_digest(
            map(FileTree.text_digests, self) if digests is None else digests
        )
        return digest_results, self.only(unresolved_paths, small)

    def text_pairs(self) -> DataFrame:
        return file_diff.pair_texts(*map(FileTree.texts, self))

    def _split_tables(self, separator: str, range_bytes: int) -> list[DelimitedFiles]:
        return [
            DelimitedFiles.split(TextRanges(tree, range_bytes), separator, as_text=True)
            for tree in self
        ]

    def _changed_tables(self, separator: str, range_bytes: int) -> list[DelimitedFiles]:
        tables = self.where(is_table())
        if not self.expected.root:
            return [
                DelimitedFiles.whole(tree.texts(), separator)
                for tree in tables.sift()[1]
            ]
        _, unresolved_files = tables.sift(
            TextRanges(tree, range_bytes).digests() for tree in tables
        )
        return unresolved_files._split_tables(separator, range_bytes)

    def statuses(
        self,
        text_threshold: float = 0,
        separator: str = ",",
        range_bytes: int = RANGE_BYTES,
    ) -> DataFrame:
        """Return the ``status`` of each expected ``path``.

        The status is ``missing``, ``unreadable``, ``missing_sheet``, ``columns_differ`` or ``values_differ``
        for tables, ``text_differs`` for text changed by more than ``text_threshold`` percent, or ``same``.
        """

        # A warehouse file is already a single value, but a delimited file on disk can be any size and is read in ranges.
        def compute_digests(tree: FileTree) -> DataFrame:
            workbook_digests = compute_workbook_digests(tree.where(is_workbook()))
            other_files = tree.where(~is_workbook())
            if not tree.root:
                return union_by_name(other_files.text_digests(), workbook_digests)
            table_ranges = TextRanges(tree.where(is_table()), range_bytes)
            return union_by_name(
                other_files.where(~is_table()).text_digests(),
                table_ranges.digests(),
                workbook_digests,
            )

        workbook_status = when(
            is_workbook(), sheet_status("digest", "delivered.digest")
        )
        digest_results, unresolved_paths, small = _resolve_by_digest(
            map(compute_digests, self), workbook_status
        )

        tables = self.where(is_table()).only(unresolved_paths, small)
        if self.expected.root:
            table_statuses = delimited_diff.table_statuses(
                *tables._split_tables(separator, range_bytes)
            )
        else:
            table_statuses = file_diff.table_statuses(tables.text_pairs(), separator)

        is_text = ~is_table()
        text_results = (
            digest_results.where("status IS NULL")
            .where(is_text)
            .withColumn("failed", lit(True))
        )
        if text_threshold > 0:
            pairs = self.where(is_text).only(unresolved_paths, small).text_pairs()
            text_results = file_diff.compute_change_ratios(
                pairs, text_results, text_threshold
            )
        return union_by_name(
            digest_results.where("status IS NOT NULL").select("path", "status"),
            table_statuses,
            text_results.selectExpr(
                "path", "IF(failed, 'text_differs', 'same') AS status"
            ),
        )

    def cell_differences(
        self, separator: str = ",", range_bytes: int = RANGE_BYTES
    ) -> DataFrame:
        """Return the cell-level differences for readable delimited files present in both trees."""
        if not self.expected.root:
            return file_diff.diff_cells(
                self.where(is_table()).sift()[1].text_pairs(), separator
            )
        return delimited_diff.cell_differences(
            *self._changed_tables(separator, range_bytes)
        )

    def row_differences(
        self, keys: Sequence[str], separator: str = ",", range_bytes: int = RANGE_BYTES
    ) -> DataFrame:
        """Run ``delimited_diff.row_differences`` on readable delimited files present in both trees."""
        return delimited_diff.row_differences(
            *self._changed_tables(separator, range_bytes), keys
        )

    def workbook_differences(self) -> DataFrame:
        """Return ``diff_sheets`` rows for all workbooks, plus one per ``missing_file`` or ``unreadable`` workbook."""
        workbooks = read_workbooks(*self.where(col("path").contains(WORKBOOK_SUFFIX)))
        digest_results, unresolved_paths, small = _resolve_by_digest(
            map(Workbooks.digests, workbooks)
        )
        kind_expr = "IF(status = 'missing', 'missing_file', status) AS kind"
        file_errors = digest_results.where("status != 'same'").selectExpr(
            "path", kind_expr
        )
        cells = [
            side.cells(broadcast_if_small(unresolved_paths, small))
            for side in workbooks
        ]
        return union_by_name(diff_sheets(*cells), file_errors)


def _resolve_by_digest(
    digests: Iterable[DataFrame], fallback_status: Column | None = None
) -> tuple[DataFrame, DataFrame, bool]:
    """Return the digest comparison, the unresolved paths, and whether those paths are small enough to broadcast."""
    digest_results = checkpoint(file_diff.compare_digests(*digests, fallback_status))
    unresolved_paths = digest_results.where("status IS NULL").select("path")
    return digest_results, unresolved_paths, fits_broadcast(unresolved_paths)


def _store_status_comparison(statuses: DataFrame, output_dir: str | None) -> Comparison:
    path = f"{resolve_output_dir(statuses.sparkSession, 'comparison', output_dir)}/statuses"
    return store_comparison(statuses, col("status") != "same", path)


def _store_workbook_comparison(
    differences: DataFrame, output_dir: str | None
) -> Comparison:
    path = f"{resolve_output_dir(differences.sparkSession, 'comparison', output_dir)}/workbook_differences"
    return store_comparison(differences, lit(True), path)


def check_folders(
    spark: SparkSession,
    expected_dir: str,
    actual_dir: str,
    text_threshold: float = 0,
    *,
    encoding: str | None = None,
    separator: str = ",",
    ignore: Sequence[str] = (),
    output_dir: str | None = None,
) -> Comparison:
    """Compare two directory trees on disk and write their ``statuses``. Passes only if all are ``same``.

    Every file is included unless its name matches a pattern in ``ignore``. For directories written
    by Spark, use ``sources.trees.METADATA_FILE_PATTERNS``.
    """
    delivery = Delivery(
        *[
            FileTree.in_folder(spark, folder, encoding, ignore)
            for folder in (expected_dir, actual_dir)
        ]
    )
    return _store_status_comparison(
        delivery.statuses(text_threshold, separator), output_dir
    )


def check_workbooks(
    spark: SparkSession,
    expected_dir: str,
    actual_dir: str,
    ignore: Sequence[str] = (),
    output_dir: str | None = None,
) -> Comparison:
    """Write the ``workbook_differences`` between two directory trees on disk. Passes only if there are none."""
    delivery = Delivery(
        *[
            FileTree.in_folder(spark, folder, ignore=ignore)
            for folder in (expected_dir, actual_dir)
        ]
    )
    return _store_workbook_comparison(delivery.workbook_differences(), output_dir)


def list_changed_cells(
    spark: SparkSession,
    expected_dir: str,
    actual_dir: str,
    *,
    encoding: str | None = None,
    separator: str = ",",
    ignore: Sequence[str] = (),
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Diff the delimited files in two directory trees on disk by cell. Each task reads ``range_bytes`` at a time."""
    delivery = Delivery(
        *[
            FileTree.in_folder(spark, folder, encoding, ignore)
            for folder in (expected_dir, actual_dir)
        ]
    )
    return delivery.cell_differences(separator, range_bytes)


def list_changed_rows(
    spark: SparkSession,
    expected_dir: str,
    actual_dir: str,
    keys: Sequence[str],
    *,
    encoding: str | None = None,
    separator: str = ",",
    ignore: Sequence[str] = (),
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Like ``list_changed_cells``, but match rows on the ``keys`` columns instead of by position."""
    delivery = Delivery(
        *[
            FileTree.in_folder(spark, folder, encoding, ignore)
            for folder in (expected_dir, actual_dir)
        ]
    )
    return delivery.row_differences(keys, separator, range_bytes)


def _load_workbooks(warehouse: Warehouse) -> DataFrame:
    return warehouse.table(WORKBOOKS).withColumn("charset", lit(None).cast("string"))


def _prefilter_stored_texts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    digest_results, unresolved_files = (
        Delivery.stored(Warehouse(spark, data_dir).table(FILES))
        .where(~is_table())
        .sift()
    )
    return digest_results, unresolved_files.text_pairs()


def read_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each warehouse file using its declared charset, setting ``readable`` to false on failure.

    ``sources.trees.read_text_tree`` does the same for a directory tree on disk.
    """
    return decode_files(Warehouse(spark, data_dir).table(FILES))


def transcode_text_files(
    spark: SparkSession,
    data_dir: str,
    encoding: str = "iso-8859-1",
    mode: str = "overwrite",
    output_dir: str | None = None,
) -> DataFrame:
    """Write each warehouse text file under ``files`` for Latin-1 consumers and return its write status.

    Files that are not written are also listed in ``set_aside``. See ``write_text_tree``, which accepts
    any DataFrame of texts, for the statuses and modes.
    """
    folder = resolve_output_dir(spark, "transcoded", output_dir)
    write_results = write_text_tree(
        read_text_files(spark, data_dir), f"{folder}/files", encoding, mode
    )
    store(
        write_results.where(col("status") != STATUS_WRITTEN).select(
            "file_path", "status"
        ),
        f"{folder}/set_aside",
    )
    return write_results


def compare_folders(
    spark: SparkSession,
    data_dir: str,
    text_threshold: float = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each expected warehouse file's status, comparing tables and sheets as tables and the rest as text.

    If a path is in both file tables, the reports table takes precedence. ``check_folders`` does the
    same for two directory trees on disk and also returns the pass/fail result.
    """
    warehouse = Warehouse(spark, data_dir)
    reports = warehouse.table(FILES)
    workbooks = _load_workbooks(warehouse)
    duplicate_paths = workbooks.select("file_path").join(
        reports, "file_path", "left_semi"
    )
    if not duplicate_paths.isEmpty():
        workbooks = workbooks.join(
            broadcast_if_small(duplicate_paths), "file_path", "left_anti"
        )
    files = reports.unionByName(workbooks)
    return _store_status_comparison(
        Delivery.stored(files).statuses(text_threshold), output_dir
    ).rows


def compare_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the missing files and sheets, unmatched columns and differing cells of the warehouse workbooks.

    ``check_workbooks`` does the same for two directory trees on disk and also returns the pass/fail result.
    """
    delivery = Delivery.stored(_load_workbooks(Warehouse(spark, data_dir)))
    return _store_workbook_comparison(delivery.workbook_differences(), output_dir).rows


def compare_csv_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that differ between each delivered table and the expected one.

    ``list_changed_cells`` does the same for two directory trees on disk, with files of any size.
    """
    return Delivery.stored(Warehouse(spark, data_dir).table(FILES)).cell_differences()


def compare_csv_rows(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ("code_visite",)
) -> DataFrame:
    """Return the stays removed, added or changed in each delivered table, ignoring row order.

    ``list_changed_rows`` does the same for two directory trees on disk, with files of any size.
    """
    return Delivery.stored(Warehouse(spark, data_dir).table(FILES)).row_differences(
        keys
    )


def compare_text_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the character spans deleted from and inserted into each expected text."""
    _, pairs = _prefilter_stored_texts(spark, data_dir)
    return file_diff.diff_text_spans(pairs)


def compare_text_ratio(
    spark: SparkSession, data_dir: str, threshold: float = 10
) -> DataFrame:
    """Return the percentage by which each delivered text differs and whether it exceeds ``threshold``."""
    digest_results, pairs = _prefilter_stored_texts(spark, data_dir)
    return file_diff.compute_change_ratios(
        pairs, digest_results.where("status = 'same' OR status IS NULL"), threshold
    )
