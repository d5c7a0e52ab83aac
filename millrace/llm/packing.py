"""Pack tokenised documents into training sequences, splitting only those longer than one sequence.

Pieces are hash-partitioned into groups of bounded size, so every group has the corpus's length distribution,
and each group is packed by bin completion. The least-filled sequences of all groups are then repacked together,
so partitioning barely affects packing efficiency. Only row ids and lengths are shuffled for this.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)
from millrace.llm.bin_completion import pack_sizes
from millrace.llm.frames import map_texts, unwrap_rows, wrap_rows
from millrace.llm.token_ids import load_encoder
from millrace.sources.scratch import materialize

ID_BYTES = 4
PIECES_PER_GROUP = 10_000
STEPS_PER_PIECE = 20
MIN_SEARCH_STEPS = 100_000
# Each distinct word is encoded once per chunk, so larger chunks avoid more repeated work.
CHUNK_BYTES = 6 << 20


def split_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns one row per piece: the document's id, ``piece`` (from 0), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers). A null or empty text yields only ``end_id``.
    Rows with a null or duplicate id are processed like any other. Executors do not need the tokenizer file.
    """
    encode = load_encoder(tokenizer_path)

    def encode_and_split(texts: pa.Array) -> pa.Array:
        encoded = encode(texts)
        doc_offsets = encoded.offsets.to_numpy()
        token_ids = np.insert(
            encoded.values.to_numpy(), doc_offsets[1:], end_id
        ).astype("<i4", copy=False)
        doc_offsets = doc_offsets + np.arange(len(doc_offsets))
        n_pieces = -(-np.diff(doc_offsets) // capacity)
        piece_offsets = np.append(
            np.repeat(doc_offsets[:-1], n_pieces)
            + capacity * concat_ranges(0, n_pieces),
            doc_offsets[-1],
        )
        buffers = [
            None,
            pa.array(ID_BYTES * piece_offsets, pa.int32()).buffers()[1],
            pa.py_buffer(token_ids),
        ]
        return to_list_array(
            pa.Array.from_buffers(pa.binary(), len(piece_offsets) - 1, buffers),
            lengths_to_offsets(n_pieces),
        )

    pieces = map_texts(text_col, encode_and_split, "array<binary>", CHUNK_BYTES)
    return (
        docs.select(id_col, pieces.alias("pieces"))
        .select(id_col, F.posexplode("pieces").alias("piece", "ids"))
        .select(
            id_col,
            "piece",
            F.expr(f"piece * {capacity}L AS start"),
            F.expr(f"octet_length(ids) DIV {ID_BYTES} AS length"),
            "ids",
        )
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    length_col: str = "length",
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Bin-pack pieces into as few sequences of ``capacity`` tokens as the search can find.

    Adds or replaces ``sequence_id`` and ``offset``; offsets are contiguous from 0. Every row is assigned once,
    including duplicates, and rows of equal length are interchangeable. A null or negative length counts as zero,
    and a length above ``capacity`` raises ``ValueError``.
    """
    length = F.greatest(F.col(length_col).cast("long"), F.lit(0))
    numbered = materialize(
        wrap_rows(pieces, no=F.monotonically_increasing_id(), size=length)
    )
    n_pieces, max_length = numbered.selectExpr(
        "count(*)", "coalesce(max(size), 0)"
    ).first()
    if max_length > capacity:
        raise ValueError(
            f"a piece of length {max_length} does not fit a sequence of {capacity}"
        )

    def pack_group(group: pa.Table) -> pa.Table:
        return _pack_group(group, capacity)

    remaining = numbered.select("no", "size")
    assigned = []
    first_group_id = 0
    while True:
        n_groups = max(1, math.ceil(n_pieces / group_pieces))
        groups = remaining.withColumn(
            "grp",
            F.expr(
                f"{first_group_id} + pmod(xxhash64(no, {first_group_id}), {n_groups})"
            ),
        )
        schema = (
            "no long, size long, sequence_id long, offset long, is_emptiest boolean"
        )
        layout = materialize(groups.groupBy("grp").applyInArrow(pack_group, schema))
        remaining = layout.filter("is_emptiest").select("no", "size")
        if n_groups == 1 or (n_remaining := remaining.count()) > n_pieces / 2:
            break
        assigned.append(layout.filter("NOT is_emptiest"))
        n_pieces = n_remaining
        first_group_id = first_group_id + n_groups
    assignments = reduce(DataFrame.union, assigned, layout).select(
        "no", "sequence_id", "offset"
    )
    return unwrap_rows(numbered.join(assignments, "no"), "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its concatenated ``ids`` and piece ``offsets`` for the attention mask."""
    grouped = packed.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, ids))) AS pieces")
    )
    ids_expr = "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids"
    return grouped.selectExpr("sequence_id", ids_expr, "pieces.offset AS offsets")


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    group = group.sort_by([("size", "ascending"), ("no", "ascending")])
    sizes = [size for size in group["size"].to_pylist() if size]
    bins = pack_sizes(
        sizes, capacity, max(MIN_SEARCH_STEPS, STEPS_PER_PIECE * len(sizes))
    ) or [[]]
    bins.sort(key=sum, reverse=True)
    bins[0] += [0] * (len(group) - len(sizes))

    # The solver returns only sizes, so sort them to align with the rows, which are also sorted by size.
    counts = np.array([len(bin_items) for bin_items in bins])
    packed_sizes = np.concatenate(bins)
    bin_indices = lengths_to_row_indices(counts)
    starts = lengths_to_offsets(packed_sizes)
    offsets = starts[:-1] - starts[lengths_to_offsets(counts)[bin_indices]]
    order = np.argsort(packed_sizes, kind="stable")
    return pa.table(
        {
            "no": group["no"],
            "size": group["size"],
            "sequence_id": (group["grp"][0].as_py() << 32) + bin_indices[order],
            "offset": offsets[order],
            "is_emptiest": bin_indices[order] == len(bins) - 1,
        }
    )
