"""Detect evaluation benchmark contamination in training documents.

Benchmark n-grams are compiled into Wu-Manber tables and shipped to the tasks, so the corpus is searched without a
shuffle. A benchmark too large for one set of tables is split into parts, each requiring another corpus scan.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import to_list_array, to_struct_array, concat_ranges
from millrace.llm.frames import (
    text_digest,
    map_texts,
    null_to_empty,
    unwrap_rows,
    wrap_rows,
)
from millrace.llm.words import NON_ALPHANUMERIC_BYTES, Words
from millrace.llm.wu_manber import WuManber
from millrace.operators.scans import Span, scan, total
from millrace.operators.skew import lookup
from millrace.sources.scratch import materialize

WINDOW_WORDS = 10
PART_BYTES = 4 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text_col: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Annotate each document with the spans that match an item in ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Matching uses each
    item's n-grams of ``window`` words, or the whole item if it is shorter. Adds or replaces these columns:

    - ``n_words``: the document's word count;
    - ``spans``: the merged ranges of word positions (``start``, ``end``, half-open) covered by matches;
    - ``item_ids``: the sorted, distinct ids of the matched items.

    All rows are preserved, including duplicates. Null document or item text is treated as empty. Items with a
    null id contribute spans but are omitted from ``item_ids``. Each process holds at most ``part_bytes`` of the
    benchmark, plus one item, at a time.
    """
    return unwrap_rows(
        _match_benchmark(docs, benchmark, window, text_col, part_bytes),
        "n_words",
        "spans",
        "item_ids",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text_col: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds a match, leaving the rest unchanged."""
    return unwrap_rows(
        _match_benchmark(docs, benchmark, window, text_col, part_bytes).filter(
            "size(spans) = 0"
        )
    )


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int, text_col: str, part_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    return_type = f"struct<n_words: long, spans: array<struct<start: long, end: long>>, item_ids: array<{id_type}>>"

    def match_items(items: DataFrame) -> Column:
        return map_texts(
            text_col, _NgramIndex(items.toArrow(), window).search, return_type
        ).alias("found")

    first_part, *remaining_parts = _parts(benchmark, part_bytes)
    annotated = wrap_rows(docs, found=match_items(first_part)).select("row", "found.*")
    if not remaining_parts:
        return annotated

    # Matches from the remaining parts are sparse, so join them back to the documents on the text digest.
    scans = (
        docs.select(text_digest(text_col).alias("digest"), match_items(part))
        for part in remaining_parts
    )
    matches = reduce(
        DataFrame.union,
        [materialize(df.filter("size(found.spans) > 0").distinct()) for df in scans],
    )
    agg_exprs = [
        F.expr(f"flatten(collect_list(found.{name})) AS more_{name}")
        for name in ("spans", "item_ids")
    ]
    extra_matches = materialize(matches.groupBy("digest").agg(*agg_exprs))
    key_cols = {
        "digest": text_digest(F.col("row")[text_col]),
        "no": F.monotonically_increasing_id(),
    }
    joined = lookup(
        materialize(annotated.withColumns(key_cols)),
        extra_matches,
        ["digest"],
        spread_by="no",
        how="left",
    )
    item_ids = F.expr(
        "array_sort(array_union(item_ids, coalesce(more_item_ids, array())))"
    )
    return _merge_overlapping_spans(
        joined, "concat(spans, coalesce(more_spans, array()))"
    ).withColumn("item_ids", item_ids)


def _parts(benchmark: DataFrame, part_bytes: int) -> Iterator[DataFrame]:
    """Split the benchmark into one or more parts, each limited to ``part_bytes`` plus one item."""
    items = benchmark.select(
        "item_id", F.make_valid_utf8(null_to_empty("text")).alias("text")
    ).filter("text != ''")
    item_bytes = F.expr(
        "16L + octet_length(text) + coalesce(octet_length(string(item_id)), 0)"
    )
    if (items.select(F.sum(item_bytes)).first()[0] or 0) <= part_bytes:
        yield items
        return
    numbered = materialize(
        items.distinct().withColumn("no", F.monotonically_increasing_id())
    )
    with_offsets = materialize(
        scan(numbered, [], ["no"], before=total(item_bytes, Span.BEFORE))
    )
    for part in range(
        with_offsets.select(F.max("before")).first()[0] // part_bytes + 1
    ):
        yield with_offsets.filter(f"before DIV {part_bytes} = {part}").select(
            "item_id", "text"
        )


def _merge_overlapping_spans(df: DataFrame, spans_expr: str) -> DataFrame:
    """Merge overlapping or adjacent spans: sort starts and ends separately, then split where start > previous end."""
    starts_expr = "filter(starts, (start, i) -> i = 0 OR start > ends[i - 1])"
    ends_expr = "filter(ends, (stop, i) -> i = size(ends) - 1 OR starts[i + 1] > stop)"
    merged_expr = f"zip_with({starts_expr}, {ends_expr}, (start, stop) -> named_struct('start', start, 'end', stop))"
    boundary_cols = {
        f"{name}s": F.expr(f"sort_array({spans_expr}.{name})")
        for name in ("start", "end")
    }
    return df.withColumns(boundary_cols).withColumn("spans", F.expr(merged_expr))


class _NgramIndex:
    """Index of benchmark n-grams, with one matcher per length so short items don't limit every shift distance."""

    def __init__(self, items: pa.Table, window: int):
        items = items.sort_by("item_id")
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        self._ids = encoded_ids.dictionary
        self._id_numbers = encoded_ids.indices.fill_null(-1).to_numpy()
        words = Words.split(items["text"].combine_chunks(), NON_ALPHANUMERIC_BYTES)
        hashes = words.hashes()
        ngram_sizes = np.minimum(words.counts, window)
        self._searchers = []
        for size in np.unique(ngram_sizes[ngram_sizes > 0]).tolist():
            item_idx = np.flatnonzero(ngram_sizes == size)
            ngram_starts = concat_ranges(
                words.bounds[item_idx], words.counts[item_idx] - size + 1
            )
            self._searchers.append(WuManber(words, hashes, ngram_starts, size))

    def search(self, texts: pa.Array) -> pa.Array:
        words = Words.split(texts, NON_ALPHANUMERIC_BYTES)
        hashes = words.hashes()
        ranges = [np.zeros((2, 0), np.int64)]
        item_matches = [np.zeros((2, 0), np.int64)]
        for searcher in self._searchers:
            starts, patterns = searcher.find(words, hashes)
            ranges.append(np.stack([starts, starts + searcher.size]))
            text_idx, patterns = _distinct_pairs(words.text_of(starts), patterns)
            item_idx, item_counts = searcher.sources(patterns)
            item_matches.append(
                np.stack([np.repeat(text_idx, item_counts), self._id_numbers[item_idx]])
            )
        text_idx, id_codes = np.hstack(item_matches)
        text_idx, id_codes = _distinct_pairs(
            text_idx[id_codes >= 0], id_codes[id_codes >= 0]
        )
        item_ids = to_list_array(
            self._ids.take(id_codes),
            np.searchsorted(text_idx, np.arange(len(texts) + 1)),
        )
        return to_struct_array(
            n_words=words.counts,
            spans=_build_match_spans(words, *np.hstack(ranges)),
            item_ids=item_ids,
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)


def _build_match_spans(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Merge matches into maximal spans per text, with positions relative to that text's first word."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    text_idx = words.text_of(starts)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (text_idx[1:] != text_idx[:-1])
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    text_idx = text_idx[is_boundary[:-1]]
    spans = to_struct_array(
        start=starts - words.bounds[text_idx], end=ends - words.bounds[text_idx]
    )
    return to_list_array(spans, np.searchsorted(text_idx, np.arange(len(words.bounds))))
