"""Cluster near-duplicate documents by the Jaccard similarity of their shingle sets.

1. Compute every document's MinHash sketch in one scan. Exact duplicates collapse into a single *node*.
2. Drop half keys that occur in only one node. Pairs of the remaining half keys form the LSH bucket keys.
3. Verify each node against one leader: the most representative node for two of its half keys, and thus for a bucket.
   This connects most of a near-duplicate cluster with one comparison per member, without enumerating its buckets.
4. Resolve buckets that still span multiple components exactly. Large buckets are regrouped by their members' rarest
   shingles, which similar sets must share (prefix filtering), so texts that only share a passage are never compared.

Only candidate texts are re-read or shuffled.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import to_list_array, to_struct_array, lengths_to_offsets
from millrace.llm.frames import text_digest, map_texts, unwrap_rows, wrap_rows
from millrace.llm.minhash import TensoredBands, shingle_sets
from millrace.operators.graph import connected_components
from millrace.operators.skew import find_hot_keys, lookup
from millrace.sources.scratch import Workspace, materialize

BUCKET_KEYS = ["half", "other_half"]
# Larger buckets are regrouped by rare shingles before their members are compared.
MAX_SMALL_BUCKET_SIZE = 8
# Number of pivots (members compared with the rest of their group) in the first round, and the growth factor per round.
FIRST_PIVOTS = 64
PIVOT_GROWTH = 16


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criteria: texts match if their shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` consecutive words, or
    the whole text if it is shorter. ``miss_rate`` is the probability that a pair exactly at the threshold shares
    no LSH bucket; it drops sharply at higher similarities.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must lie in (0, 1]"
            )

    def reached(self, overlap: str, size: str, other_size: str) -> str:
        """Build an exact integer SQL predicate for whether two sets sharing ``overlap`` shingles meet the threshold."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        return f"{numerator + denominator}L * {overlap} >= {numerator}L * ({size} + {other_size})"


def find_near_duplicate_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the minimum id in the connected component, and ``kept`` is true when it equals the row's id.
    Null texts and texts with no words never match. Rows that share an id are treated as separate documents, and
    duplicate rows are preserved. ``component_id`` is null only if every member's id is null.
    """
    with Workspace(docs.sparkSession) as workspace:
        sketches, components = _NearDuplicateSearch(
            docs, similarity, id_col, text_col, workspace
        ).run()
        joined = lookup(
            sketches,
            components.drop("holds_first"),
            ["digest"],
            spread_by="node",
            how="left",
        )
        return materialize(
            joined.select(
                F.col("id").alias(id_col),
                F.col("size").alias("n_shingles"),
                F.expr("coalesce(first_id, id) AS component_id"),
                F.expr("id <=> coalesce(first_id, id) AS kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged copy of each component's minimum-id row. Rows with no words are always kept."""
    with Workspace(docs.sparkSession) as workspace:
        components = materialize(
            _NearDuplicateSearch(docs, similarity, id_col, text_col, workspace).run()[1]
        )
    keyed_docs = wrap_rows(docs, id=F.col(id_col), digest=text_digest(text_col))
    joined = lookup(keyed_docs, components, ["digest"], spread_by="id", how="left")
    canonical_docs = joined.filter("holds_first AND id <=> first_id").dropDuplicates(
        ["digest"]
    )
    return unwrap_rows(joined.filter("holds_first IS NULL").unionByName(canonical_docs))


class _NearDuplicateSearch:
    """One near-duplicate search. Steps are materialized in the workspace, so executor loss reruns at most one."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity,
        id_col: str,
        text_col: str,
        workspace: Workspace,
    ):
        self._docs = docs.select(
            F.col(id_col).alias("id"), F.col(text_col).alias("text")
        )
        self._similarity = similarity
        self._work = workspace

    def run(self) -> tuple[DataFrame, DataFrame]:
        """Return the per-row sketches, and the component ``first_id`` of each ``digest`` in a multi-row component."""
        with self._work.capturing():
            sketches = materialize(self._sketches())
            aggs = [
                f"min({name}) AS {name}" for name in ("id", "node", "size", "halves")
            ] + ["count(*) AS copies"]
            unique_texts = materialize(
                sketches.filter("size > 0").groupBy("digest").agg(*map(F.expr, aggs))
            )
            nodes = self._work.save(
                _drop_unshared_halves(unique_texts), replacing=unique_texts
            )
            candidates = nodes.filter("size(halves) >= 2")
            node_shingles = materialize(self._sets(candidates))

            edges = materialize(
                self._verified(_link_to_leaders(candidates), node_shingles)
            )
            labels = connected_components(edges)
            labels = self._settle(
                self._open_groups(candidates, labels, node_shingles),
                edges,
                labels,
                node_shingles,
            )
            return sketches.drop("halves"), materialize(
                _get_component_min_ids(
                    _with_component_labels(nodes.drop("halves"), labels)
                )
            )

    def _sketches(self) -> DataFrame:
        shingle_words = self._similarity.shingle_words
        bands = TensoredBands.for_threshold(
            self._similarity.threshold, self._similarity.miss_rate
        )

        def compute_sketches(texts: pa.Array) -> pa.Array:
            shingles, offsets = shingle_sets(texts, shingle_words)
            sizes = np.diff(offsets)
            halves = (
                bands.halves(shingles, offsets[:-1][sizes > 0]).ravel().view(np.int64)
            )
            return to_struct_array(
                size=sizes,
                halves=to_list_array(
                    halves, lengths_to_offsets((sizes > 0) * bands.n_halves)
                ),
            )

        sketch_col = map_texts(
            "text", compute_sketches, "struct<size: long, halves: array<long>>"
        )
        sketches = self._docs.select(
            "id", text_digest("text").alias("digest"), sketch_col.alias("sketch")
        )
        return sketches.select(
            "id", "digest", "sketch.*", F.monotonically_increasing_id().alias("node")
        )

    def _sets(self, nodes: DataFrame) -> DataFrame:
        """Compute the full shingle sets for the given nodes."""
        shingle_words = self._similarity.shingle_words

        def compute_shingles(texts: pa.Array) -> pa.Array:
            shingles, offsets = shingle_sets(texts, shingle_words)
            return to_list_array(shingles.view(np.int64), offsets)

        node_digests = materialize(nodes.select("digest", "node"))
        texts = lookup(
            self._docs.withColumn("digest", text_digest("text")),
            node_digests,
            ["digest"],
            spread_by="id",
        )
        unique_texts = texts.groupBy("node").agg(F.first("text").alias("text"))
        shingled = unique_texts.select(
            "node", map_texts("text", compute_shingles, "array<long>").alias("shingles")
        )
        return shingled.withColumn("size", F.size("shingles"))

    def _verified(self, pairs: DataFrame, node_shingles: DataFrame) -> DataFrame:
        """Keep the (``src``, ``dst``) pairs whose exact similarity meets the threshold. ``dst`` may be very skewed."""
        pairs = materialize(pairs)
        if pairs.isEmpty():
            return pairs
        src_sets = _select_shingle_sets(node_shingles, pairs, "src").selectExpr(
            "node AS src", "shingles", "size"
        )
        dst_sets = _select_shingle_sets(node_shingles, pairs, "dst").toDF(
            "dst", "other_shingles", "other_size"
        )
        joined = (
            find_hot_keys(pairs, ["dst"], ["src"])
            .join(pairs, dst_sets, spread_by="src")
            .join(src_sets, "src")
        )
        overlap = "size(array_intersect(shingles, other_shingles))"
        return joined.filter(
            self._similarity.reached(overlap, "size", "other_size")
        ).select("src", "dst")

    def _open_groups(
        self, nodes: DataFrame, labels: DataFrame, node_shingles: DataFrame
    ) -> DataFrame:
        """Build candidate groups such that every undiscovered edge falls within a group.

        ``ahead`` is an upper bound on a member's overlap with nodes that share no earlier group with it.
        """
        nodes = materialize(
            _with_component_labels(nodes.select("node", "size", "halves"), labels)
        )
        buckets = materialize(_find_multi_component_buckets(nodes))
        small = buckets.filter(f"n_members <= {MAX_SMALL_BUCKET_SIZE}")
        large = buckets.filter(f"n_members > {MAX_SMALL_BUCKET_SIZE}")
        members = materialize(
            lookup(
                _explode_buckets(nodes),
                small.select(*BUCKET_KEYS),
                BUCKET_KEYS,
                spread_by="node",
            )
        )
        by_rare_shingle = self._rare_shingles(
            _select_shingle_sets(
                node_shingles, materialize(_find_candidate_nodes(nodes, large)), "node"
            )
        )
        by_bucket = members.select(
            F.xxhash64(*BUCKET_KEYS).alias("grp"),
            "node",
            "size",
            F.col("size").alias("ahead"),
        )
        return by_bucket.unionByName(by_rare_shingle)

    def _rare_shingles(self, node_shingles: DataFrame) -> DataFrame:
        """Apply prefix filtering: with shingles sorted rarest first, similar sets must have overlapping prefixes."""
        shingles = materialize(node_shingles).selectExpr(
            "node", "size", "explode(shingles) AS grp"
        )
        shared_shingles = materialize(
            shingles.groupBy("grp")
            .agg(F.count("*").alias("holders"))
            .filter("holders > 1")
        )
        return (
            lookup(shingles, shared_shingles, ["grp"], spread_by="node")
            .groupBy("node", "size")
            .agg(
                F.expr("sort_array(collect_list(struct(holders, grp))).grp AS ordered")
            )
            .selectExpr("node", "size", "size(ordered) AS n_shared", "ordered")
            .selectExpr(
                "node", "size", "n_shared", "posexplode(ordered) AS (place, grp)"
            )
            .selectExpr("grp", "node", "size", "n_shared - place AS ahead")
            .filter(self._similarity.reached("ahead", "size", "ahead"))
        )

    def _settle(
        self,
        groups: DataFrame,
        edges: DataFrame,
        labels: DataFrame,
        node_shingles: DataFrame,
    ) -> DataFrame:
        """Compare nodes across components until no group spans more than one, and return the final labels.

        Each round picks *pivots* from outside a group's largest component, compares them with all members of other
        components, then removes them from the group. Nodes that become connected are never compared again.
        """
        for iteration in count():
            n_pivots = FIRST_PIVOTS * PIVOT_GROWTH**iteration
            groups = materialize(
                self._with_pivots(
                    materialize(_with_component_labels(groups, labels)), n_pivots
                )
            )
            pivots = groups.filter("is_pivot").selectExpr(
                "grp",
                "node AS dst",
                "label AS other_label",
                "size AS other_size",
                "ahead AS other_ahead",
            )
            pairs = (
                lookup(groups, pivots, ["grp"], spread_by="node")
                .filter("label != other_label AND (NOT is_pivot OR node > dst)")
                .filter(
                    self._similarity.reached(
                        "least(ahead, other_ahead)", "size", "other_size"
                    )
                )
            )
            new_edges = materialize(
                self._verified(
                    pairs.selectExpr("node AS src", "dst").distinct(), node_shingles
                )
            )
            if not new_edges.isEmpty():
                edges = edges.union(new_edges)
                labels = connected_components(edges)
            groups = groups.filter(f"NOT is_pivot AND outsiders > {n_pivots}").select(
                "grp", "node", "size", "ahead"
            )
            if groups.isEmpty():
                return labels

    def _with_pivots(self, groups: DataFrame, n_pivots: int) -> DataFrame:
        """Keep members of multi-component groups that could match, and flag about ``n_pivots`` pivots per group."""
        label_stats = groups.groupBy("grp", "label").agg(
            F.expr("count(*) AS n"), F.expr("min(size) AS smallest")
        )
        aggs = [
            "max_by(label, n) AS main",
            "sum(n) - max(n) AS outsiders",
            "min(smallest) AS smallest",
        ]
        unresolved_groups = materialize(
            label_stats.groupBy("grp").agg(*map(F.expr, aggs)).filter("outsiders > 0")
        )
        is_pivot = f"label != main AND pmod(xxhash64(node, {n_pivots}), outsiders) < {n_pivots}"
        return (
            lookup(groups, unresolved_groups, ["grp"], spread_by="node")
            .filter(self._similarity.reached("ahead", "size", "smallest"))
            .withColumn("is_pivot", F.expr(is_pivot))
        )


def _drop_unshared_halves(texts: DataFrame) -> DataFrame:
    """Drop half keys unique to one text, and keep only texts that have exact duplicates or could share a bucket.

    Nodes are renumbered so that the most representative ones, with the fewest unshared half keys, sort first.
    """
    unshared_masks = (
        texts.selectExpr("node", "posexplode(halves) AS (place, half)")
        .groupBy("half")
        .agg(
            F.expr("min(node) AS node"),
            F.expr("min(place) AS place"),
            F.expr("count(*) AS holders"),
        )
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.expr("bit_or(shiftleft(1L, place)) AS lone"))
    )
    return (
        texts.join(unshared_masks, "node", "left")
        .fillna({"lone": 0})
        .filter("copies > 1 OR size(halves) - bit_count(lone) >= 2")
        .selectExpr(
            "digest",
            "id",
            "copies",
            "size",
            "shiftleft(bigint(bit_count(lone)), 56) | node AS node",
            "filter(halves, (half, place) -> getbit(lone, place) = 0) AS halves",
        )
    )


def _link_to_leaders(nodes: DataFrame) -> DataFrame:
    """Pair each ``src`` with the smallest other node ``dst`` that is the minimum for at least two of its half keys."""
    node_halves = nodes.selectExpr("node AS src", "explode(halves) AS half")
    leaders = materialize(node_halves.groupBy("half").agg(F.min("src").alias("dst")))
    pairs = lookup(node_halves, leaders, ["half"], spread_by="src").filter("src != dst")
    return (
        pairs.groupBy("src", "dst")
        .count()
        .filter("count >= 2")
        .groupBy("src")
        .agg(F.min("dst").alias("dst"))
    )


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    """Explode each labelled node into one row per bucket, i.e. per pair of its half keys."""
    node_halves = nodes.selectExpr("*", "posexplode(halves) AS (place, half)")
    return node_halves.selectExpr(
        "node",
        "size",
        "label",
        "half",
        "explode(slice(halves, 1, place)) AS other_half",
    )


def _find_multi_component_buckets(nodes: DataFrame) -> DataFrame:
    """Find buckets that span multiple components, deduplicating buckets with identical members."""
    aggs = [
        "min(node) AS leader",
        "count(*) AS n_members",
        "bit_xor(xxhash64(node)) AS membership",
    ]
    buckets = (
        _explode_buckets(nodes)
        .groupBy(*BUCKET_KEYS)
        .agg(*map(F.expr, [*aggs, "min(label) != max(label) AS mixed"]))
    )
    by_membership = buckets.filter("mixed").groupBy("leader", "n_members", "membership")
    return by_membership.agg(F.min(F.struct(*BUCKET_KEYS)).alias("bucket")).select(
        "bucket.*", "n_members"
    )


def _find_candidate_nodes(nodes: DataFrame, buckets: DataFrame) -> DataFrame:
    """Find nodes with at least two of the buckets' half keys.

    The result is a superset of the buckets' members, and needs only one row per half key instead of per LSH table.
    """
    halves = materialize(
        buckets.select(F.explode(F.array(*BUCKET_KEYS)).alias("half")).distinct()
    )
    matches = lookup(
        nodes.selectExpr("node", "explode(halves) AS half"),
        halves,
        ["half"],
        spread_by="node",
    )
    return matches.groupBy("node").count().filter("count >= 2").select("node")


def _select_shingle_sets(
    node_shingles: DataFrame, df: DataFrame, node_col: str
) -> DataFrame:
    """Semi-join the shingle sets to the nodes in ``node_col``. Sets are large, so filter them before any shuffle."""
    return lookup(
        node_shingles,
        df.select(F.col(node_col).alias("node")).distinct(),
        ["node"],
        None,
        how="left_semi",
    )


def _with_component_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each node's component ``label``. Isolated nodes are labelled with their own node id."""
    joined = lookup(
        df,
        labels.withColumnRenamed("vertex", "node"),
        ["node"],
        spread_by=None,
        how="left",
    )
    return joined.withColumn("label", F.coalesce("label", "node"))


def _get_component_min_ids(nodes: DataFrame) -> DataFrame:
    """Map each text in a multi-row component to its minimum id. ``holds_first`` flags the text with that id."""
    nodes = materialize(nodes)
    aggs = [
        "min(id) AS first_id",
        "min(struct(id IS NULL, id, digest)).digest AS first",
        "sum(copies) AS n",
    ]
    min_ids = materialize(
        nodes.groupBy("label").agg(*map(F.expr, aggs)).filter("n > 1").drop("n")
    )
    joined = lookup(nodes, min_ids, ["label"], spread_by="node")
    return joined.selectExpr("digest", "first_id", "digest = first AS holds_first")
