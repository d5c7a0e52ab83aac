"""Community detection by multilevel modularity optimization.

Implements the Louvain method (Blondel et al., 2008) with synchronous sweeps. Unlike plain label
propagation, it penalizes community size, so one account that everybody follows does not collapse
the whole graph into a single community.
"""

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from millrace.operators.graph import (
    symmetrize_edges,
    compose_label_mappings,
    relabel_edges,
)
from millrace.operators.group_choice import EdgeBlocks
from millrace.operators.skew import find_hot_keys, fits_broadcast
from millrace.sources.scratch import Workspace, materialize

# Percentage of vertices allowed to move per sweep. If all moved, neighbors would keep swapping communities.
MOVING_PERCENT = 60
# Simultaneous moves can stall a sweep by chance, so a level ends only after this many sweeps without improvement.
PATIENCE = 2


def find_communities(edges: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Return each ``vertex`` with its community ``label``. Edges are symmetrized, so reciprocal ones count twice.

    Sweeps and levels continue until the modularity gain falls below ``tolerance``.
    """
    with Workspace(edges.sparkSession) as work:
        graph = symmetrize_edges(edges).withColumn("weight", F.lit(1))
        total_weight = max(2 * edges.count(), 1)
        mappings = []
        while True:
            assignments, gain = _optimize_level(graph, total_weight, tolerance, work)
            mappings.append(assignments)
            if gain < tolerance:
                return materialize(
                    compose_label_mappings(mappings, work).select("vertex", "label")
                )
            labels = assignments.select("vertex", "label")
            labels = F.broadcast(labels) if fits_broadcast(labels) else labels
            coarsened = (
                relabel_edges(graph, labels)
                .groupBy("src", "dst")
                .agg(F.expr("sum(weight) AS weight"))
            )
            graph = work.save(coarsened, replacing=graph)


def _optimize_level(
    graph: DataFrame, total_weight: int, tolerance: float, work: Workspace
) -> tuple[DataFrame, float]:
    """Run sweeps starting from singleton communities, and return the best assignments and their modularity gain."""
    degrees = graph.groupBy(F.col("src").alias("vertex")).agg(
        F.expr("sum(weight) AS degree")
    )
    best_assignments = assignments = work.save(
        degrees.withColumn("label", F.col("vertex"))
    )
    can_broadcast = fits_broadcast(assignments)
    best_scores = []
    with EdgeBlocks(graph, assignments, total_weight) as blocks:
        for sweep in count():
            # Each sweep also computes its input's modularity, up to a per-level constant from self-loops.
            with_volume = (
                _with_volume(assignments, can_broadcast)
                if sweep
                else assignments.withColumn("volume", F.col("degree"))
            )
            next_assignments, gain = _sweep(with_volume, blocks, sweep, work)
            modularity = gain / total_weight
            if not best_scores or modularity > best_scores[-1]:
                best_assignments = assignments
            best_scores.append(max([modularity, *best_scores[-1:]]))
            if (
                sweep >= PATIENCE
                and best_scores[-1] - best_scores[-1 - PATIENCE] < tolerance
            ):
                return best_assignments, best_scores[-1] - best_scores[0]
            assignments = next_assignments


def _with_volume(assignments: DataFrame, can_broadcast: bool) -> DataFrame:
    """Add ``volume``, the total degree of the vertex's community.

    Communities never outnumber vertices, so the volumes can be broadcast whenever the vertices can.
    """
    volumes = assignments.groupBy("label").agg(F.expr("sum(degree) AS volume"))
    if can_broadcast:
        return assignments.join(F.broadcast(volumes), "label")
    return find_hot_keys(assignments, ["label"], ["vertex"]).join(
        assignments, volumes, "vertex"
    )


def _sweep(
    assignments: DataFrame, blocks: EdgeBlocks, seed: int, work: Workspace
) -> tuple[DataFrame, float]:
    """Run one sweep and return the new assignments and the total gain of the input assignments."""
    updated, gain = _move(blocks.choices(assignments), seed, work, "offer")
    non_hubs = updated.filter(~blocks.is_hub).drop("offer")
    if not blocks.has_hubs:
        return non_hubs, gain
    hubs, hub_gain = _move(blocks.hub_choices(updated), seed, work)
    return non_hubs.union(hubs), gain + hub_gain


def _move(
    choices: DataFrame, seed: int, work: Workspace, *keep: str
) -> tuple[DataFrame, float]:
    """Move a sample of vertices to the neighboring community with the best modularity gain, and sum ``own_gain``.

    Singletons are always eligible, but moves between two singletons go in only one direction to prevent swaps.
    """
    move_condition = f"""IF(own_lone, NOT lone OR xxhash64(label, {seed}) < xxhash64(own_label, {seed}),
                   pmod(xxhash64(vertex, {seed}), 100) < {MOVING_PERCENT})"""
    observation = Observation()
    observed = choices.observe(observation, F.sum("own_gain").alias("gain"))
    updated = work.save(
        observed.selectExpr(
            "vertex",
            "degree",
            f"IF({move_condition}, label, own_label) AS label",
            *keep,
        )
    )
    return updated, observation.get.get("gain") or 0.0
