"""Iterative graph algorithms on a DataFrame of distinct edges ``src -> dst``.

Each iteration runs a join and a map-side aggregation, then checkpoints to shared storage, so losing an
executor costs at most one iteration. A high-degree vertex's neighbours are never collected in one task.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from millrace.operators.skew import find_hot_keys, choose_num_partitions, lookup
from millrace.sources.scratch import Workspace, materialize, new_folder
from millrace.sources.stores import BatchLog

# BFS prunes edges into visited vertices at this interval, so each hop only checks the levels added since.
HOPS_PER_PRUNING = 8


@contextmanager
def along_edges(edges: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins a DataFrame keyed by ``vertex`` to each vertex's outgoing edges.

    The edges are salted, partitioned and sorted once, so later joins shuffle only the vertex table.
    """
    hot_keys = find_hot_keys(edges, ["src"], ["dst"])
    partitioned = hot_keys.salted(edges, "dst").repartition(
        choose_num_partitions(edges), *hot_keys.salted_keys
    )
    cached_edges = partitioned.sortWithinPartitions(*hot_keys.salted_keys).persist()
    try:
        yield lambda vertices: hot_keys.join_salted(
            cached_edges.hint("merge"), vertices.withColumnRenamed("vertex", "src")
        )
    finally:
        cached_edges.unpersist()


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their vertex's ``label``. The edges must be symmetric."""
    hot_keys = find_hot_keys(edges, ["src"], ["dst"])
    src_labels = labels.selectExpr("vertex AS src", "label")
    other_cols = [column for column in edges.columns if column not in ("src", "dst")]
    # Reverse each edge so the second join can reuse the same hot keys.
    half_labelled = hot_keys.join(edges, src_labels, "dst").selectExpr(
        "dst AS src", "src AS dst", "label AS far_end", *other_cols
    )
    return hot_keys.join(half_labelled, src_labels, "dst").selectExpr(
        "label AS src", "far_end AS dst", *other_cols
    )


def compose_label_mappings(levels: list[DataFrame], workspace: Workspace) -> DataFrame:
    """Compose ``vertex`` to ``label`` mappings, where each level's vertices are the previous level's labels."""
    merged = levels[-1]
    for level in reversed(levels[:-1]):
        final_labels = merged.selectExpr("vertex AS label", "label AS final")
        joined = lookup(level, final_labels, ["label"], spread_by="vertex", how="left")
        merged = workspace.save(
            joined.selectExpr("vertex", "coalesce(final, label) AS label"),
            replacing=merged,
        )
    return merged


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``vertex``. Dangling vertices distribute their score uniformly."""
    with Workspace(edges.sparkSession) as workspace, along_edges(
        edges
    ) as join_out_edges:
        endpoints = edges.selectExpr("stack(2, src, 1, dst, 0) AS (vertex, leaving)")
        state = workspace.save(
            endpoints.groupBy("vertex").agg(
                F.expr("sum(leaving) AS degree"), F.expr("0D AS inflow")
            )
        )
        n_vertices, n_sinks = state.selectExpr(
            "greatest(count(*), 1)", "count_if(degree = 0)"
        ).first()
        # Each score is a uniform base score plus the damped contributions from incoming edges.
        base_score, sink_inflow = 1 / n_vertices, 0.0
        for _ in range(iterations):
            score = f"({base_score!r}D + {damping!r}D * inflow)"
            contributions = join_out_edges(state).selectExpr(
                "dst AS vertex", "0L AS degree", f"{score} / degree AS inflow"
            )
            sink_metrics = Observation()
            state = workspace.save(
                contributions.union(state.selectExpr("vertex", "degree", "0D"))
                .groupBy("vertex")
                .agg(F.expr("max(degree) AS degree"), F.expr("sum(inflow) AS inflow"))
                .observe(
                    sink_metrics, F.expr("sum(IF(degree = 0, inflow, 0)) AS inflow")
                ),
                replacing=state,
            )
            base_score = (
                1 - damping + damping * (n_sinks * base_score + damping * sink_inflow)
            ) / n_vertices
            sink_inflow = sink_metrics.get.get("inflow") or 0.0
        return materialize(
            state.selectExpr(
                "vertex", f"{base_score!r}D + {damping!r}D * inflow AS score"
            )
        )


def hop_counts(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a breadth-first search from ``sources`` and return each reachable ``vertex`` with its minimum ``hops``."""
    spark = edges.sparkSession
    levels = BatchLog(spark, new_folder(spark, "hops"), "vertex long")
    levels.append(0, sources.select("vertex"))
    with Workspace(spark) as workspace:
        for hop in count(1):
            if hop % HOPS_PER_PRUNING == 0:
                visited = levels.read(range(hop - HOPS_PER_PRUNING, hop)).selectExpr(
                    "vertex AS dst"
                )
                edges = workspace.save(
                    lookup(edges, visited, ["dst"], spread_by="src", how="left_anti"),
                    replacing=edges,
                )
            frontier = levels.read([hop - 1]).selectExpr("vertex AS src")
            reached = lookup(
                edges, frontier, ["src"], spread_by="dst", how="left_semi"
            ).selectExpr("dst AS vertex")
            recently_visited = levels.read(range(hop - hop % HOPS_PER_PRUNING, hop))
            levels.append(
                hop, reached.distinct().join(recently_visited, "vertex", "left_anti")
            )
            if levels.read([hop]).isEmpty():
                break
    return levels.read().selectExpr("vertex", "int(batch) AS hops")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``vertex`` with a ``label`` that identifies its connected component.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020): every vertex merges into the vertex with the smallest hash within two hops. The
    graph shrinks by a constant factor per level, so even long chains take logarithmic time.
    """
    with Workspace(edges.sparkSession) as workspace:
        graph, levels = symmetrize_edges(edges), []
        while not levels or not graph.isEmpty():
            min_hash_label = F.expr(
                f"min_by(label, xxhash64(label, {len(levels)})) AS label"
            )
            one_hop_labels = (
                graph.selectExpr("src AS vertex", "explode(array(src, dst)) AS label")
                .groupBy("vertex")
                .agg(min_hash_label)
            )
            hot_keys = find_hot_keys(graph, ["src"], ["dst"])
            two_hop_labels = hot_keys.join(
                graph, one_hop_labels.withColumnRenamed("vertex", "src"), "dst"
            )
            levels.append(
                workspace.save(
                    two_hop_labels.groupBy(F.col("dst").alias("vertex")).agg(
                        min_hash_label
                    )
                )
            )
            graph = workspace.save(
                relabel_edges(graph, levels[-1]).filter("src != dst").distinct(),
                replacing=graph,
            )
        return materialize(compose_label_mappings(levels, workspace))


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Return each ``vertex`` with its ``degree`` and number of ``triangles``, treating edges as undirected.

    Edges are oriented towards the higher-degree endpoint, so hubs have few out-edges and no out-degree exceeds
    sqrt(2 * |E|). Each triangle is found once, by intersecting the adjacency lists of its two lowest-ranked vertices.
    """
    symmetric_edges = materialize(
        symmetrize_edges(edges).filter("src != dst").distinct()
    )
    degrees = materialize(
        symmetric_edges.groupBy(F.col("src").alias("vertex")).agg(
            F.count("*").alias("degree")
        )
    )
    ranked_edges = relabel_edges(
        symmetric_edges, degrees.selectExpr("vertex", "struct(degree, vertex) AS label")
    )
    oriented_edges = materialize(
        ranked_edges.filter("src < dst").selectExpr(
            "src.vertex AS src", "dst.vertex AS dst"
        )
    )
    adjacency_lists = materialize(
        oriented_edges.groupBy("src").agg(F.collect_list("dst").alias("above"))
    )
    triangle_vertices = (
        lookup(
            oriented_edges,
            adjacency_lists.toDF("dst", "above_dst"),
            ["dst"],
            spread_by="src",
        )
        .join(adjacency_lists, "src")
        .selectExpr("src", "dst", "explode(array_intersect(above, above_dst)) AS third")
        .selectExpr("stack(3, src, dst, third) AS vertex")
    )
    counts = triangle_vertices.groupBy("vertex").agg(F.count("*").alias("triangles"))
    return degrees.join(counts, "vertex", "left").fillna({"triangles": 0})
