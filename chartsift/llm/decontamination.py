"""Detect benchmark questions and answers in a corpus with an Aho-Corasick automaton.

Documents and benchmark items are normalised the same way: A to Z are lower-cased, and a word is a run
of ASCII letters, digits and non-ASCII characters. A single automaton holds the whole benchmark, so each
document is scanned once and is never shuffled.

Storing overlapping windows (word n-grams) would repeat each word thirteen times. Instead, the automaton
uses one symbol per word, and its patterns are the consecutive half windows of each item; every full
window contains at least one of them. The candidate windows around a match are then verified byte for byte.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import cached_property
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, explode, expr, lit
from pyspark.sql.pandas.types import from_arrow_type

from chartsift.llm.frames import (
    limit_arrow_batch_size,
    with_computed_columns,
    restore_columns,
    set_aside,
)
from chartsift.operators.shaping import with_columns_no_inline
from chartsift.schemas import quoted, require_columns

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

_HIT_TYPE = pa.struct({"word": pa.int32(), "start": pa.int32(), "end": pa.int32()})
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "hits": pa.list_(_HIT_TYPE), "items": pa.list_(pa.string())}
)


def _hash_to_symbols(words: list[bytes]) -> str:
    """Map each word to one byte of its hash. Hashes differ between processes, so each builds its own automaton."""
    return (
        np.fromiter(map(hash, words), np.int64, len(words))
        .astype(np.uint8)
        .tobytes()
        .decode("latin-1")
    )


@dataclass
class _Benchmark:
    """The normalised fields of all benchmark items, one per line, with the item id of each line."""

    text: bytes
    items: list[str]
    window_words: int

    @property
    def half_window(self) -> int:
        return (self.window_words + 1) // 2

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        half = self.half_window
        for field in self.text.splitlines():
            symbols = _hash_to_symbols(field.split())
            halves = [
                symbols[i : i + half]
                for i in range(0, len(symbols) - half + 1, self.window_words - half + 1)
            ]
            for pattern in halves if len(symbols) >= self.window_words else [symbols]:
                automaton.add_word(pattern)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _windows(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted hashes of all windows, with each window's start and end byte offsets and field index."""
        hashes = array("q")
        locations = array("I")
        offsets = [0]
        for field_index, field in enumerate(self.text.splitlines()):
            offsets = list(
                accumulate(
                    (len(word) + 1 for word in field.split()), initial=offsets[-1]
                )
            )
            for start, next_start in zip(
                offsets, offsets[min(self.window_words, len(offsets) - 1) :]
            ):
                hashes.append(hash(self.text[start : next_start - 1]))
                locations.extend((start, next_start - 1, field_index))
        order = np.argsort(hashes)
        return np.asarray(hashes)[order], np.asarray(locations).reshape(-1, 3)[order]

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """Yield the start index, exclusive end index and item ids of each benchmark window found in ``words``."""
        spans = set()
        for last, size in (
            self.automaton.iter(_hash_to_symbols(words)) if self.items else ()
        ):
            spans.add((last + 1 - size, last + 1))
            if size == self.half_window:
                ends = range(
                    max(last + 1, self.window_words),
                    min(last + 1 - size + self.window_words, len(words)) + 1,
                )
                spans.update((end - self.window_words, end) for end in ends)
        for start, end in spans:
            window, (hashes, locations) = b" ".join(words[start:end]), self._windows
            candidates = locations[
                hashes.searchsorted(hash(window)) : hashes.searchsorted(
                    hash(window), "right"
                )
            ].tolist()
            if items := {
                self.items[field]
                for first, last, field in candidates
                if self.text[first:last] == window
            }:
                yield start, end, items


def _read_benchmark(
    benchmark: DataFrame, key: str, fields: Sequence[str], window: int, max_bytes: int
) -> _Benchmark:
    require_columns(benchmark, [key, *fields], "the benchmark")
    item = coalesce(col(quoted(key)).cast("string"), lit(""))
    texts = benchmark.select(
        item.alias("item"), explode(F.array(*map(quoted, fields))).alias("text")
    ).dropna()
    if (
        size := texts.selectExpr(
            "zeroifnull(sum(octet_length(item || text) + 1))"
        ).first()[0]
    ) > max_bytes:
        raise ValueError(
            f"the benchmark has {size} bytes: raise max_benchmark_bytes and the executors' memory"
        )
    rows = texts.selectExpr("item", "binary(text)").collect()
    entries = [
        (item, line)
        for item, text in rows
        if (line := b" ".join(text.translate(_NORMALISATION_TABLE).split()))
    ]
    return _Benchmark(
        b"\n".join(line for _, line in entries), [item for item, _ in entries], window
    )


def _locate_hits(
    normalised: bytes, span_starts: Sequence[int], span_ends: Sequence[int]
) -> list[tuple[int, int, int]]:
    """Return the index of each word covered by the spans, with its code point offsets in the original text."""
    data = np.frombuffer(normalised, np.uint8)
    starts, ends = (
        np.flatnonzero(np.diff(data != 0x20, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    start_counts, end_counts = (
        np.bincount(bounds, minlength=len(starts) + 1)
        for bounds in (span_starts, span_ends)
    )
    hits = np.flatnonzero(np.cumsum(start_counts - end_counts))
    char_offsets = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    return list(
        zip(
            hits.tolist(),
            char_offsets[starts[hits]].tolist(),
            char_offsets[ends[hits]].tolist(),
        )
    )


def _scan_text(benchmark: _Benchmark, text: bytes) -> tuple[int, list, list[str]]:
    normalised = text.translate(_NORMALISATION_TABLE)
    if not (matches := list(benchmark.occurrences(words := normalised.split()))):
        return len(words), [], []
    span_starts, span_ends, items = zip(*matches)
    return (
        len(words),
        _locate_hits(normalised, span_starts, span_ends),
        sorted(set().union(*items)),
    )


def _scan(documents: DataFrame, benchmark: _Benchmark) -> Column:
    """Return a struct column with the word count, matched words and matched benchmark items of ``text``."""
    broadcast = documents.sparkSession.sparkContext.broadcast(
        {"fields": astuple(benchmark)}
    )
    limit_arrow_batch_size(documents.sparkSession)

    def scan(texts: pa.Array) -> pa.Array:
        # Workers reuse the broadcast value across tasks, so caching on it avoids rebuilding the automaton.
        cached_benchmark = broadcast.value.setdefault(
            "built", _Benchmark(*broadcast.value["fields"])
        )
        return pa.array(
            [_scan_text(cached_benchmark, text.as_py() or b"") for text in texts],
            _SCAN_RESULT_TYPE,
        )

    return arrow_udf(scan, from_arrow_type(_SCAN_RESULT_TYPE))(
        col("text").cast("binary")
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    item_key: str = "item_id",
    item_fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    min_percent: int = CONTAMINATED_PERCENT,
    max_benchmark_bytes: int = 2**25,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add columns describing each document's overlap with the benchmark's ``item_fields``, e.g. question and answer.

    ``n_words`` is the word count and ``n_hit`` the number of words inside a matching window. ``items``
    lists the matched item ids, sorted as strings, and ``passages`` the maximal runs of matched words,
    as ``start`` and ``end`` code point offsets in the original text. A document is ``contaminated``
    if at least one word and at least ``min_percent`` of its words match.

    Null and empty texts have no words, in both documents and items. Items with the same id count as
    one, and a null id becomes the empty string. Each row is scanned independently, without truncation.
    Other columns pass through unless an output column has the same name. Empty input gives empty output.

    Each Python worker needs 10 to 20 bytes of memory per byte of the benchmark. Its size is checked
    before it is collected, and ``ValueError`` is raised if it exceeds ``max_benchmark_bytes``.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    matcher = _read_benchmark(
        benchmark, item_key, item_fields, window_words, max_benchmark_bytes
    )
    work_df = with_columns_no_inline(
        set_aside(documents, id=key, text=text), found=_scan(documents, matcher)
    )
    work_df = with_computed_columns(
        work_df,
        n_words="found.n_words",
        hit_words="found.hits",
        n_hit="bigint(size(found.hits))",
    )
    starts = (
        "filter(hit_words, (hit, k) -> NOT get(hit_words, k - 1).word <=> hit.word - 1)"
    )
    ends = (
        "filter(hit_words, (hit, k) -> NOT get(hit_words, k + 1).word <=> hit.word + 1)"
    )
    return restore_columns(
        work_df,
        documents,
        "n_words",
        "n_hit",
        items=col("found.items"),
        passages=expr(
            f"zip_with({starts}, {ends}, (a, b) -> named_struct('start', a.start, 'end', b.end))"
        ),
        contaminated=expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    **options,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving the input schema."""
    flagged = find_contamination(
        set_aside(documents, doc_id=key, text=text), benchmark, **options
    )
    return restore_columns(flagged.where("NOT contaminated"), documents)
