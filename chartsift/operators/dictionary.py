"""The dictionary that maps keywords to diagnosis codes."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from chartsift.functions.codes import split_codes
from chartsift.functions.query_syntax import keyword_rejection_reason
from chartsift.functions.text import words
from chartsift.operators.joins import broadcast_if_small, fits_broadcast
from chartsift.schemas import quoted, require_columns

ENTRY_COLUMNS = ("keyword", "codes", "code_list", "status")


class Dictionary:
    """A validated table of ``keyword`` and comma-separated ``codes``.

    ``entries`` has one row per input row, with its normalized ``code_list`` and a ``status``:
    ``no_keyword``, ``no_codes``, ``syntax`` (the keyword uses query syntax) or ``ok``.
    Extra columns are passed through under internal aliases, which ``extras`` maps to their original names.
    """

    def __init__(self, table: DataFrame, name: str = "keywords") -> None:
        require_columns(table, ["keyword", "codes"], "the dictionary")
        self.table = table
        self.name = name
        extra_columns = [
            column for column in table.columns if column not in ("keyword", "codes")
        ]
        self.extras = {
            f"_extra{index}": column for index, column in enumerate(extra_columns)
        }

    @cached_property
    def entries(self) -> DataFrame:
        extra_exprs = [
            f"{quoted(column)} AS {alias}" for alias, column in self.extras.items()
        ]
        status = """
            CASE WHEN status = 'no_keyword' THEN status WHEN size(code_list) = 0 THEN 'no_codes'
            ELSE coalesce(status, 'ok') END
        """
        return (
            self.table.selectExpr("keyword", "codes", *extra_exprs)
            .withColumns(
                {
                    "code_list": split_codes("codes"),
                    "status": keyword_rejection_reason("keyword"),
                }
            )
            .withColumn("status", expr(status))
        )

    @cached_property
    def small(self) -> bool:
        """Whether the dictionary is small enough to broadcast. Computed once and cached."""
        return fits_broadcast(self.table)

    def lookup(self, derived_df: DataFrame) -> DataFrame:
        """Broadcast ``derived_df`` if the dictionary is small. Its size must be proportional to the dictionary's."""
        return broadcast_if_small(derived_df, self.small)

    @property
    def usable(self) -> DataFrame:
        """Entries that are valid for a plain keyword audit."""
        return self.entries.where("status = 'ok'")

    @property
    def rejected(self) -> DataFrame:
        """Entries that failed validation, with the reason in ``status``."""
        return self.entries.where("status != 'ok'").select("keyword", "codes", "status")

    @property
    def with_codes(self) -> DataFrame:
        """Usable entries, plus those that only need their query syntax parsed."""
        return self.entries.where("status IN ('ok', 'syntax')")

    @property
    def known_words(self) -> DataFrame:
        """Each distinct ``word`` across all keywords, including rejected ones."""
        return self.table.select(explode(words("keyword")).alias("word")).distinct()

    @property
    def keyword_codes(self) -> DataFrame:
        """Distinct ``(keyword, code)`` pairs from the usable entries."""
        return self.usable.select(
            "keyword", explode("code_list").alias("code")
        ).distinct()
