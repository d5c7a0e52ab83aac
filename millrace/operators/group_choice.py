"""Find the neighbouring group with the highest modularity gain for each vertex.

Vertices are hash-partitioned into bounded blocks, each storing its vertices' incoming edges. Edges are not reshuffled:
each iteration only exchanges neighbours' group labels, as one serialized payload (``parcel``) per pair of blocks.
Payloads are sorted by vertex, so the indices of an edge's endpoints are stable across iterations.

To avoid skew, edges into a hub (a high-degree vertex) are stored in the source's block and partially aggregated there
(``offer``). Ties in gain go to the vertex's current group, then to the group with the highest label hash (``draw``).
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.skew import lookup

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate maximum number of edges per task, and the degree above which a vertex is treated as a hub.
BLOCK_EDGES = 1_000_000
HUB_DEGREE = 200_000

GROUP = ["label", "draw", "volume", "lone"]
PAYLOAD_SCHEMA = "block int, parcel binary"


class EdgeBlocks:
    """Symmetric weighted edges, partitioned once and reused across iterations. ``vertices`` must include ``degree``."""

    def __init__(self, graph: DataFrame, vertices: DataFrame, total_weight: int):
        cores = graph.sparkSession.sparkContext.defaultParallelism
        self._n_blocks = cores * max(
            1, math.ceil(graph.count() / (cores * BLOCK_EDGES))
        )
        self._total_weight = total_weight
        self.is_hub = F.col("degree") > HUB_DEGREE
        hubs = vertices.filter(self.is_hub).select("vertex", F.lit(True))
        self.has_hubs = not hubs.isEmpty()

        edges = graph.filter("src != dst")
        block_key = "dst"
        sender_key = "src"
        if self.has_hubs:
            for endpoint, other in (("src", "dst"), ("dst", "src")):
                edges = lookup(
                    edges,
                    hubs.toDF(endpoint, f"{endpoint}_is_hub"),
                    [endpoint],
                    spread_by=other,
                    how="left",
                )
            block_key = "IF(dst_is_hub, src, dst)"
            sender_key = "IF(src_is_hub AND dst_is_hub IS NULL, dst, src)"
        # Block ``far`` sends the group of ``src``. Zero-weight self-loops give every member an index in its block.
        edges = edges.selectExpr(
            "src",
            "dst",
            "weight",
            f"{self._home(block_key)} AS block",
            f"{self._home(sender_key)} AS far",
        )
        self_loops = self._members(vertices).selectExpr(
            "vertex", "vertex", "0", "block", "block"
        )
        payloads = self._dealt(
            edges.union(self_loops).mapInArrow(_serialize_batches, PAYLOAD_SCHEMA)
        ).groupBy("block")
        self._layout = self._dealt(
            payloads.applyInArrow(
                _build_block_layout, "block int, routes binary, edges binary"
            )
        )

    def __enter__(self) -> "EdgeBlocks":
        self._layout.persist()
        return self

    def __exit__(self, *_) -> None:
        self._layout.unpersist()

    def choices(self, groups: DataFrame) -> DataFrame:
        """Return the best ``label`` for each ``vertex``, given its ``degree`` and its group's ``label`` and ``volume``.

        ``lone`` is true if the chosen group is a singleton; ``own_label``, ``own_lone`` and ``own_gain`` describe the
        current group. Hubs get partial aggregates in ``offer`` instead, to be merged by :meth:`hub_choices`.
        """
        key_type = groups.schema["vertex"].dataType.simpleString()
        total_weight = self._total_weight
        schema = f"""vertex {key_type}, degree long, label {key_type}, lone boolean, own_label {key_type}, own_lone boolean,
            own_gain double, offer struct<label: {key_type}, lone: boolean, own: boolean, rest: long, weight: long>"""
        routes, edges = (
            self._layout.select("block", column).groupBy("block")
            for column in ("routes", "edges")
        )
        members = self._dealt(self._members(groups)).withColumns(
            {"draw": F.xxhash64("label"), "is_hub": self.is_hub}
        )
        payloads = (
            members.groupBy("block")
            .cogroup(routes)
            .applyInArrow(_send_member_labels, f"{PAYLOAD_SCHEMA}, sender int")
        )
        cogrouped = self._dealt(payloads).groupBy("block").cogroup(edges)
        return cogrouped.applyInArrow(
            lambda messages, layout: _choose_groups(messages, layout, total_weight),
            schema,
        )

    def hub_choices(self, partial_aggs: DataFrame) -> DataFrame:
        """Merge the partial aggregates from all blocks and return the best group for each hub."""
        gain_expr = (
            f"sum(weight) - double(degree) * min(rest) / {self._total_weight} AS gain"
        )
        own_group_exprs = [
            f"max(IF(own, {name}, NULL)) AS own_{name}"
            for name in ("label", "lone", "gain")
        ]
        return (
            partial_aggs.filter(self.is_hub)
            .select("vertex", "degree", "offer.*")
            .groupBy("vertex", "degree", "label")
            .agg(
                F.expr(gain_expr),
                F.expr("any(lone) AS lone"),
                F.expr("any(own) AS own"),
            )
            .groupBy("vertex", "degree")
            .agg(
                *map(
                    F.expr,
                    [
                        "max(struct(gain, own, xxhash64(label) AS draw, label, lone)) AS choice",
                        *own_group_exprs,
                    ],
                )
            )
            .select(
                "vertex",
                "degree",
                "choice.label",
                "choice.lone",
                "own_label",
                "own_lone",
                "own_gain",
            )
        )

    def _members(self, vertices: DataFrame) -> DataFrame:
        """Assign each vertex to its ``block``, replicating hubs to every block."""
        all_blocks = F.expr(f"sequence(0, {self._n_blocks - 1})")
        home_block = F.expr(f"array({self._home('vertex')})")
        return vertices.withColumn(
            "block", F.explode(F.when(self.is_hub, all_blocks).otherwise(home_block))
        )

    def _home(self, vertex: str) -> str:
        return f"int(pmod(xxhash64({vertex}), {self._n_blocks}))"

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._n_blocks, "block")


def _build_block_layout(parcels: pa.Table) -> pa.Table:
    """Build a block's routing table and edge list, where ``src`` indexes received labels and ``dst`` local members."""
    edges = pa.concat_tables(
        map(_deserialize_table, parcels["parcel"])
    ).combine_chunks()
    src, dst = (
        np.unique(edges[endpoint].to_numpy(), return_inverse=True)[1]
        for endpoint in ("src", "dst")
    )
    block_offset = edges["far"].to_numpy().astype(np.int64) * len(edges)
    # Edges are symmetric, so the block that sends one endpoint's label needs the other endpoint's label.
    route_keys = np.sort(block_offset + dst)
    target_block, member_idx = np.divmod(
        route_keys[np.diff(route_keys, prepend=-1) > 0], len(edges)
    )
    routes = pa.table(
        {"to": target_block.astype(np.int32), "member": member_idx.astype(np.int32)}
    )
    src = np.unique(block_offset + src, return_inverse=True)[1]
    edges = pa.table(
        {
            "src": src.astype(np.int32),
            "dst": dst.astype(np.int32),
            "weight": edges["weight"],
        }
    )
    edges = edges.filter(pc.greater(edges["weight"], 0)).sort_by("dst")
    return pa.table(
        {
            "block": parcels["block"][:1],
            "routes": [_serialize_table(routes)],
            "edges": [_serialize_table(edges)],
        }
    )


def _send_member_labels(members: pa.Table, layout: pa.Table) -> pa.Table:
    """Send full member rows to their own block, and their group columns to the blocks storing their outgoing edges."""
    members = members.take(np.argsort(members["vertex"].to_numpy())).combine_chunks()
    members = members.append_column(
        "lone", pc.equal(members["volume"], members["degree"])
    )
    routes = _deserialize_table(layout["routes"][0])
    block = members["block"][0]
    routes = routes.filter(pc.not_equal(routes["to"], block))
    remote_payloads = _serialize_by_block(
        members.select(GROUP).take(routes["member"]), routes["to"].to_numpy()
    )
    payloads = pa.concat_tables(
        [_serialize_by_block(members, members["block"].to_numpy()), remote_payloads]
    )
    return payloads.append_column("sender", pa.repeat(block, len(payloads)))


def _choose_groups(messages: pa.Table, layout: pa.Table, total_weight: int) -> pa.Table:
    """Return the best group for each non-hub vertex in a block, plus the block's partial aggregates for hubs."""
    by_sender = dict(
        zip(messages["sender"].to_pylist(), map(_deserialize_table, messages["parcel"]))
    )
    members = by_sender[messages["block"][0].as_py()]
    groups = pa.concat_tables(
        by_sender[sender].select(GROUP) for sender in sorted(by_sender)
    )
    volume, label_hash, is_singleton = (
        groups[name].to_numpy() for name in ("volume", "draw", "lone")
    )
    label = groups["label"].combine_chunks()
    degree = members["degree"].to_numpy()
    is_hub = members["is_hub"].to_numpy()
    own_idx = np.arange(len(members)) + sum(
        len(by_sender[sender])
        for sender in by_sender
        if sender < messages["block"][0].as_py()
    )
    own_weight, src, dst, weight = _weights_by_group(
        _deserialize_table(layout["edges"][0]), label, own_idx
    )
    own_gain = (
        own_weight
        - degree.astype(np.float64) * (volume[own_idx] - degree) / total_weight
    )
    gain = weight - degree[dst].astype(np.float64) * volume[src] / total_weight

    best_edges = np.flatnonzero(gain > own_gain[dst])
    for criterion in (gain, label_hash[src]):
        max_per_vertex = np.full(len(members), criterion.min(initial=0))
        np.maximum.at(max_per_vertex, dst[best_edges], criterion[best_edges])
        best_edges = best_edges[
            criterion[best_edges] == max_per_vertex[dst[best_edges]]
        ]
    chosen_idx = own_idx.copy()
    chosen_idx[dst[best_edges]] = src[best_edges]

    non_hubs = np.flatnonzero(~is_hub)
    hubs = np.flatnonzero(is_hub)
    dst_is_hub = is_hub[dst]
    choices = {"vertex": members["vertex"].take(non_hubs), "degree": degree[non_hubs]}
    choices |= {
        "label": label.take(chosen_idx[non_hubs]),
        "lone": is_singleton[chosen_idx[non_hubs]],
    }
    choices |= {
        "own_label": label.take(own_idx[non_hubs]),
        "own_lone": is_singleton[own_idx[non_hubs]],
        "own_gain": own_gain[non_hubs],
    }

    src = np.append(own_idx[hubs], src[dst_is_hub])
    dst = np.append(hubs, dst[dst_is_hub])
    partial_agg = {
        "label": label.take(src),
        "lone": is_singleton[src],
        "own": src == own_idx[dst],
    }
    partial_agg |= {
        "rest": volume[src] - partial_agg["own"] * degree[dst],
        "weight": np.append(own_weight[hubs], weight[dst_is_hub]),
    }
    hub_results = {"vertex": members["vertex"].take(dst), "degree": degree[dst]}
    hub_results |= {"offer": pa.record_batch(partial_agg).to_struct_array()}
    return pa.concat_tables(
        [pa.table(choices), pa.table(hub_results)], promote_options="default"
    ).combine_chunks()


def _weights_by_group(
    edges: pa.Table, labels: pa.Array, own: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each member's intra-group edge weight, followed by its inter-group edges summed per source group."""
    src, dst, weight = (
        edges[name].to_numpy().astype(np.int64) for name in ("src", "dst", "weight")
    )
    src_label = labels.take(src)
    own_weight = np.zeros(len(own), np.int64)
    is_internal = pc.equal(src_label, labels.take(own[dst])).to_numpy(
        zero_copy_only=False
    )
    np.add.at(own_weight, dst, weight * is_internal)
    external_edges = edges.append_column("label", src_label).filter(~is_internal)
    sums = external_edges.group_by(["dst", "label"], use_threads=False).aggregate(
        [("src", "min"), ("weight", "sum")]
    )
    return own_weight, *(
        sums[name].to_numpy() for name in ("src_min", "dst", "weight_sum")
    )


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.table(batch).sort_by("block")
        yield from _serialize_by_block(
            table.drop_columns("block"), table["block"].to_numpy()
        ).to_batches()


def _serialize_by_block(table: pa.Table, blocks: np.ndarray) -> pa.Table:
    """Serialize each run of consecutive rows with the same target block into one payload."""
    starts = np.flatnonzero(np.diff(blocks, prepend=-1))
    payloads = [
        _serialize_table(table[start:end])
        for start, end in zip(starts, [*starts[1:], len(table)])
    ]
    return pa.table(
        {
            "block": pa.array(blocks[starts], pa.int32()),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(parcel: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(parcel.as_buffer()).read_all()
