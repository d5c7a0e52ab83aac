"""Approximate nearest neighbour search by cosine similarity, using shifted Hilbert curves.

Every vector has a key on each of several curves, and each curve is partitioned into key ranges. A query is
routed to the ranges that overlap a window around its own key, and the results are merged and ranked by exact
cosine similarity. The window width is calibrated on the data: sample queries are answered by brute force, and
the window is made just wide enough to reach the target recall. Vectors of low intrinsic dimension get narrow
windows, while nearly uniform ones, which no index can speed up, get wide ones.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.arrays import concat_ranges, lengths_to_row_indices
from millrace.llm.cosines import CandidateBlock, to_scaled_matrix, l2_normalize
from millrace.llm.frames import tidy_workspace
from millrace.llm.hilbert import KEY_DTYPE, ShiftedCurves
from millrace.operators.skew import lookup
from millrace.session import get_parallelism
from millrace.sources.scratch import Workspace, materialize

NEIGHBOUR_SCHEMA = "query long, id long, score double"
# At most one row in this many is sampled as a landmark.
ROWS_PER_LANDMARK = 4
# Limit on vector components per key range, since a task holds one range in memory.
RANGE_COMPONENTS = 1 << 21


@dataclass(frozen=True)
class CurveSearchConfig:
    """Settings for the Hilbert curve search.

    ``max_landmarks`` caps the sample that sets the range boundaries, and ``max_trials`` the sample that calibrates
    the window. ``curves_at_once`` is the number of copies of the vectors on executor disks at a time; it does not
    affect the results.
    """

    recall: float = 0.97
    n_curves: int = 8
    curves_at_once: int = 2
    max_landmarks: int = 100_000
    max_trials: int = 256
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: CurveSearchConfig = CurveSearchConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    Both inputs need an integer id and a vector; other columns are ignored. The output columns are ``query_id``,
    ``rank`` (from 1), the neighbour's id and ``score``, the exact cosine similarity in double precision. Ties go
    to the smaller id, and a query never matches its own id. With fewer than ``k`` candidates, all are returned.

    Rows are skipped if the id is null, or the vector is null, zero, not of the most common length, or has a null
    or non-finite component. Rows that share an id are deduplicated by keeping the vector that sorts first.
    """
    with tidy_workspace(vectors.sparkSession) as workspace:
        inputs = _SearchInputs(vectors, queries, k, id_col, vector_col, workspace)
        return materialize(inputs.answers(_search_curves(inputs, config, workspace)))


def find_exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    queries_at_once: int = 4096,
) -> DataFrame:
    """Return the exact ``k`` nearest neighbours of each query, using one scan per batch of queries.

    This is the ground truth for measuring the recall of :func:`find_nearest_neighbours`.
    """
    with Workspace(vectors.sparkSession) as workspace:
        inputs = _SearchInputs(vectors, queries, k, id_col, vector_col, workspace)
        matches, remaining = (
            vectors.sparkSession.createDataFrame([], NEIGHBOUR_SCHEMA),
            inputs.probes,
        )
        while len(batch := remaining.orderBy("id").limit(queries_at_once).toArrow()):
            matches = matches.union(workspace.save(inputs.by_brute_force(batch)))
            remaining = inputs.probes.filter(F.col("id") > batch["id"][-1].as_py())
        return materialize(inputs.answers(matches))


class _SearchInputs:
    """Valid input rows, deduplicated so that a heavily repeated vector does not cause skew.

    Identical query vectors share one *probe*, which searches for ``k + 1`` neighbours as one may be the query itself.
    For the same reason, only the ``k + 1`` smallest ids of identical vectors can ever appear in a result.
    """

    def __init__(
        self,
        vectors: DataFrame,
        queries: DataFrame,
        k: int,
        id_col: str,
        vector_col: str,
        workspace: Workspace,
    ):
        self.wanted = k + 1
        self._id_col = id_col
        self._work = workspace
        vectors, queries = (
            _filter_valid_vectors(df, id_col, vector_col) for df in (vectors, queries)
        )
        length_counts = vectors.groupBy(F.size("vector").alias("length")).count()
        most_common = length_counts.orderBy(F.desc("count"), "length").first()
        self.dimensions = most_common["length"] if most_common else 1
        vectors, queries = (
            df.filter(F.size("vector") == self.dimensions) for df in (vectors, queries)
        )
        vectors = _reduce_hot_keys(vectors, "id", 1, _deduplicate_by_id, workspace)
        self.candidates = workspace.save(
            _reduce_hot_keys(vectors, "vector", self.wanted, self._least_ids, workspace)
        )
        self._queries = workspace.save(
            _deduplicate_by_id(queries).withColumn(
                "twins", F.sha2(F.to_json("vector"), 256)
            )
        )
        probe_aggs = [F.min("id").alias("id"), F.first("vector").alias("vector")]
        self._probes = workspace.save(self._queries.groupBy("twins").agg(*probe_aggs))
        self.probes = self._probes.drop("twins")

    def by_brute_force(self, probes: pa.Table) -> DataFrame:
        """Return the exact neighbours of a bounded batch of probes."""
        n_neighbours = self.wanted

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from CandidateBlock(batch).nearest(probes, n_neighbours)

        return _top_k_by_score(
            self.candidates.mapInArrow(scan_partition, NEIGHBOUR_SCHEMA),
            "query",
            n_neighbours,
        ).drop("rank")

    def answers(self, matches: DataFrame) -> DataFrame:
        """Merge the probes' matches, join them back to the queries, and return the top ``k`` per query."""
        top_matches = _merged(matches, self.wanted)
        by_vector = self._work.save(
            top_matches.join(self._probes.selectExpr("id AS query", "twins"), "query")
        )
        by_query = lookup(
            self._queries.selectExpr("id AS query_id", "twins"),
            by_vector,
            ["twins"],
            "query_id",
        )
        ranked = _top_k_by_score(
            by_query.filter("id != query_id"), "query_id", self.wanted - 1
        )
        return ranked.select(
            "query_id", "rank", F.col("id").alias(self._id_col), "score"
        )

    def _least_ids(self, duplicates: DataFrame) -> DataFrame:
        return _top_k_per_key(duplicates, "vector", self.wanted, F.asc("id")).drop(
            "rank"
        )


@dataclass(frozen=True)
class _LandmarkIndex:
    """Maps rows to curve positions using *landmarks*: the keys of a sample of the rows, sorted per curve."""

    curves: ShiftedCurves
    landmarks: np.ndarray

    def places(self, rows: pa.Table | pa.RecordBatch, curve_ids: range) -> np.ndarray:
        """Return each row's position on each curve in ``curve_ids``, as the number of landmarks before it."""
        unit_vectors = l2_normalize(to_scaled_matrix(rows["vector"]))
        ids = rows["id"].to_numpy()
        return np.array(
            [
                np.searchsorted(
                    self.landmarks[i], self.curves.keys(unit_vectors, ids, i)
                )
                for i in curve_ids
            ]
        )

    def spread(
        self, rows: DataFrame, curve_ids: range, range_width: int, reach: int
    ) -> DataFrame:
        """Replicate each row to every key range within ``reach`` of its position, on each curve in ``curve_ids``."""
        max_position = self.landmarks.shape[1]

        def replicate_to_ranges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for curve_id, positions in zip(
                    curve_ids, self.places(batch, curve_ids)
                ):
                    first = np.maximum(positions - reach, 0) // range_width
                    counts = (
                        np.minimum(positions + reach, max_position) // range_width
                        - first
                        + 1
                    )
                    row_indices = lengths_to_row_indices(counts)
                    key_ranges = concat_ranges(first, counts) + curve_id * (
                        max_position + 1
                    )
                    for start in range(0, len(row_indices), len(batch)):
                        chunk = slice(start, start + len(batch))
                        yield batch.take(row_indices[chunk]).append_column(
                            "key_range", pa.array(key_ranges[chunk])
                        )

        return rows.mapInArrow(
            replicate_to_ranges, f"{rows.schema.toDDL()}, key_range long"
        )


def _search_curves(
    inputs: _SearchInputs, config: CurveSearchConfig, workspace: Workspace
) -> DataFrame:
    n_rows = inputs.candidates.count()
    n_neighbours = inputs.wanted
    index = _build_landmark_index(inputs, config, n_rows)
    # The lower bound leaves enough rows in the window for a full result, regardless of the estimate.
    reach = max(_estimate_search_radius(inputs, config, index), 2 * n_neighbours)
    rows_per_position = max(n_rows, 1) / (index.landmarks.shape[1] + 1)
    range_width = math.ceil(
        min(reach / 2, RANGE_COMPONENTS / inputs.dimensions / rows_per_position)
    )

    def search_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buffer each range's candidates, which sort first, then stream its probes, whose number is unbounded."""
        current_range, buffered, block = None, [], None
        for key_range, is_probe, rows in _iter_key_range_runs(batches):
            if key_range != current_range:
                current_range = key_range
                buffered = []
                block = None
            if not is_probe:
                buffered.append(rows)
            elif buffered:
                block = block or CandidateBlock(pa.Table.from_batches(buffered))
                yield from block.nearest(rows, n_neighbours)

    def search_curve_batch(curve_ids: range) -> DataFrame:
        candidates = index.spread(
            inputs.candidates, curve_ids, range_width, reach=0
        ).withColumn("is_probe", F.lit(0))
        probes = index.spread(inputs.probes, curve_ids, range_width, reach).withColumn(
            "is_probe", F.lit(1)
        )
        matches = (
            candidates.union(probes)
            .repartitionByRange(get_parallelism(candidates.sparkSession), "key_range")
            .sortWithinPartitions("key_range", "is_probe")
            .mapInArrow(search_ranges, NEIGHBOUR_SCHEMA)
        )
        return workspace.save(_merged(matches, n_neighbours))

    curve_ids = range(config.n_curves)
    step = config.curves_at_once
    return reduce(
        DataFrame.union,
        [
            search_curve_batch(curve_ids[start : start + step])
            for start in curve_ids[::step]
        ],
    )


def _build_landmark_index(
    inputs: _SearchInputs, config: CurveSearchConfig, n_rows: int
) -> _LandmarkIndex:
    curves = ShiftedCurves(inputs.dimensions, config.n_curves, config.seed)

    @F.arrow_udf("binary")
    def compute_curve_keys(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        unit_vectors = l2_normalize(to_scaled_matrix(vectors))
        key_matrix = np.column_stack(
            [
                curves.keys(unit_vectors, ids.to_numpy(), i)
                for i in range(curves.n_curves)
            ]
        )
        return pa.array([keys.tobytes() for keys in key_matrix], pa.binary())

    sample_interval = max(ROWS_PER_LANDMARK, math.ceil(n_rows / config.max_landmarks))
    sample = inputs.candidates.filter(f"pmod(xxhash64(id), {sample_interval}) = 0")
    sample = sample.select("id", compute_curve_keys("id", "vector").alias("keys"))
    keys = (
        sample.orderBy(F.hash("id"), "id").limit(config.max_landmarks).toArrow()["keys"]
    )
    landmarks = np.frombuffer(b"".join(keys.to_pylist()), KEY_DTYPE).reshape(
        -1, config.n_curves
    )
    return _LandmarkIndex(curves, np.sort(np.ascontiguousarray(landmarks.T)))


def _estimate_search_radius(
    inputs: _SearchInputs, config: CurveSearchConfig, index: _LandmarkIndex
) -> int:
    """Estimate the radius, in landmarks, that reaches the target recall, using each neighbour's closest curve."""
    sample = (
        inputs.probes.orderBy(F.xxhash64("id"), "id")
        .limit(config.max_trials)
        .toArrow()
        .sort_by("id")
    )
    if not len(sample):
        return 0
    ground_truth = inputs.by_brute_force(sample).filter("id != query")
    pairs = inputs.candidates.join(F.broadcast(ground_truth), "id").toArrow()
    if not len(pairs):
        return 0
    curve_ids = range(config.n_curves)
    probe_indices = np.searchsorted(sample["id"].to_numpy(), pairs["query"].to_numpy())
    distances = np.abs(
        index.places(pairs, curve_ids)
        - index.places(sample, curve_ids)[:, probe_indices]
    ).min(axis=0)
    return int(np.quantile(distances, config.recall, method="higher"))


def _iter_key_range_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Split sorted batches into runs of rows with the same ``key_range`` and ``is_probe``."""
    for batch in batches:
        run_keys = 2 * batch["key_range"].to_numpy() + batch["is_probe"].to_numpy()
        for start, end in pairwise(
            np.flatnonzero(np.diff(run_keys, prepend=-1, append=-1)).tolist()
        ):
            yield *divmod(int(run_keys[start]), 2), batch[start:end]


def _filter_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    renamed = rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    # NaN sorts above infinity, so checking the min and max catches every non-finite component.
    max_abs = "greatest(abs(array_max(vector)), abs(array_min(vector)))"
    has_no_nulls = "NOT exists(vector, component -> component IS NULL)"
    return renamed.filter(
        f"id IS NOT NULL AND {max_abs} > 0 AND {max_abs} < double('inf') AND {has_no_nulls}"
    )


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def _reduce_hot_keys(
    rows: DataFrame,
    key: str,
    max_rows: int,
    reducer: Callable[[DataFrame], DataFrame],
    workspace: Workspace,
) -> DataFrame:
    """Apply ``reducer`` to keys with more than ``max_rows`` rows, detected by hash to avoid shuffling other vectors."""
    hashed = rows.withColumn("mark", F.xxhash64(key))
    hot_keys = workspace.save(
        hashed.groupBy("mark").count().filter(f"count > {max_rows}").select("mark")
    )
    if hot_keys.isEmpty():
        return rows
    hashed = hashed.withColumn("no", F.monotonically_increasing_id())
    other_rows, hot_rows = (
        lookup(hashed, hot_keys, ["mark"], "no", how)
        for how in ("left_anti", "left_semi")
    )
    return other_rows.select(rows.columns).unionByName(
        reducer(hot_rows.select(rows.columns))
    )


def _merged(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct matches per query. Filtering first means each task shuffles only its local best."""
    window = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (
        matches.withColumn("rank", F.dense_rank().over(window))
        .filter(f"rank <= {k}")
        .drop("rank")
        .distinct()
    )


def _top_k_by_score(rows: DataFrame, key: str, k: int) -> DataFrame:
    return _top_k_per_key(rows, key, k, F.desc("score"), F.asc("id"))


def _top_k_per_key(rows: DataFrame, key: str, k: int, *order_by: Column) -> DataFrame:
    """Return the first ``k`` rows per key, with their ``rank``. Spark pushes the limit down below the shuffle."""
    return rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    ).filter(f"rank <= {k}")
