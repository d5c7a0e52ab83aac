"""Select the highest-scoring root-to-leaf paths in reply trees.

Uses binary lifting (pointer doubling) with self-joins: level ``k`` maps a message to its ancestor ``2 ** k``
replies up. One pass over the levels sums the path score of each leaf, and a second expands the selected paths into
their messages. The number of rounds is logarithmic in the tree depth, and no large tree is collected in one task.
Only numbers and digests are shuffled during traversal. Texts are attached after the paths are selected, so the
input is read more than once and must be deterministic.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.frames import text_digest, null_to_empty, tidy_workspace
from millrace.operators.scans import Span, nearest, scan
from millrace.operators.skew import is_small, lookup
from millrace.sources.scratch import Workspace, materialize

# Trees with at most this many messages get their texts in a single task; larger trees are distributed by message.
MAX_SMALL_TREE_SIZE = 1024
STEP_COLUMNS = [
    "tree_id",
    "branch",
    "path_score",
    "path_length",
    "position",
    "message_id",
]


@dataclass(frozen=True)
class ReplyTrees:
    """Reply trees in which each message has a numeric ``node`` id that is unique across all trees.

    ``links`` has ``tree_id``, ``node``, ``message_id``, ``score``, ``up`` (the parent node, null for a root) and
    ``wording``, the content digest used as the join key to ``texts``, which has ``tree_id``, ``role`` and ``text``.
    """

    links: DataFrame
    texts: DataFrame


def build_reply_trees(messages: DataFrame) -> ReplyTrees:
    """Build trees from rows with ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.

    Other columns are ignored. A message whose parent is null or missing is a root. A null role or text becomes empty,
    and a null or NaN score becomes 0. Rows are deduplicated by their ids (nulls included), keeping the highest score.
    """
    score = F.expr("coalesce(nanvl(double(score), 0D), 0D) AS score")
    normalized = messages.select(
        "tree_id", "message_id", "parent_id", score, *_role_and_text()
    )
    best = F.max(F.struct("score", _content_digest(), "parent_id")).alias("best")
    with tidy_workspace(normalized.sparkSession) as workspace:
        deduplicated = (
            normalized.groupBy("tree_id", "message_id")
            .agg(best)
            .select("tree_id", "message_id", "best.*")
        )
        nodes = _assign_node_ids(deduplicated, workspace)
        parents = nodes.dropna(subset="message_id").select(
            _message_key("message_id"), F.col("node").alias("up")
        )
        linked = lookup(
            nodes.select("*", _message_key("parent_id")),
            parents,
            ["key"],
            spread_by="node",
            how="left",
        )
        links = materialize(
            linked.select("tree_id", "node", "message_id", "score", "up", "wording")
        )
    return ReplyTrees(links, normalized.select("tree_id", "role", "text"))


def build_reply_chains(turns: DataFrame) -> ReplyTrees:
    """Build trees from linear conversations (``conv_id``, ``turn``, ``role``, ``text``) by linking consecutive rows.

    Duplicate rows are kept as separate messages. Ties on ``turn`` are ordered by role and text, and null turns sort
    last. Rows with a null ``conv_id`` form one conversation. A null role or text becomes empty.
    """
    messages = turns.select(
        F.col("conv_id").alias("tree_id"),
        F.col("turn").alias("message_id"),
        *_role_and_text(),
    )
    # Include the text in the sort key only for rows that otherwise tie. A hash collision just includes an extra text.
    keyed = messages.selectExpr(
        "*",
        "xxhash64(tree_id, message_id, role) AS place",
        "isnull(message_id) AS unnumbered",
    )
    sort_cols = ["unnumbered", "message_id", "role", "tie_break"]
    with tidy_workspace(messages.sparkSession) as workspace:
        tied = workspace.save(
            keyed.groupBy("place")
            .count()
            .filter("count > 1")
            .selectExpr("place", "true AS is_tied")
        )
        flagged = lookup(
            keyed.withColumn("no", F.monotonically_increasing_id()),
            tied,
            ["place"],
            "no",
            how="left",
        )
        sortable = flagged.withColumn(
            "tie_break", F.expr("IF(is_tied, text, '')")
        ).select("tree_id", *sort_cols, _content_digest())
        linked = scan(
            _assign_node_ids(sortable, workspace),
            ["tree_id"],
            [*sort_cols, "node"],
            up=nearest("node", Span.BEFORE),
        )
        links = materialize(
            linked.selectExpr(
                "tree_id", "node", "message_id", "0D AS score", "up", "wording"
            )
        )
    return ReplyTrees(links, messages.drop("message_id"))


def select_best_paths(
    trees: ReplyTrees,
    keep: int = 1,
    then: Callable[[DataFrame], DataFrame] = lambda paths: paths,
) -> DataFrame:
    """Return the top ``keep`` paths of each tree, with one row per message on each path.

    Paths are ranked by mean score, then by length (longest first), then by leaf id. Messages in or below a cycle
    have no root and are excluded. Returns ``tree_id``, ``branch`` (the 1-based rank), ``path_score``,
    ``path_length``, ``position`` (0 at the root), ``message_id``, ``role`` and ``text``.

    ``then`` is applied separately to the rows of small and large trees. Small trees are already partitioned by
    ``tree_id``, so it can group them by ``tree_id`` and additional columns without shuffling their texts again.
    """
    steps = _select_path_steps(trees.links, keep)
    tree_sizes = trees.texts.groupBy(F.xxhash64("tree_id").alias("tree")).count()
    large_trees = materialize(
        tree_sizes.filter(f"count > {MAX_SMALL_TREE_SIZE}").select("tree")
    )
    if large_trees.isEmpty():
        return then(_attach_texts_by_tree(steps, trees.texts))

    def join_large_trees(rows: DataFrame, how: str) -> DataFrame:
        keyed = rows.withColumns(
            {"tree": F.xxhash64("tree_id"), "no": F.monotonically_increasing_id()}
        )
        return lookup(keyed, large_trees, ["tree"], "no", how).drop("tree", "no")

    small_tree_paths = _attach_texts_by_tree(
        join_large_trees(steps, "left_anti"), join_large_trees(trees.texts, "left_anti")
    )
    large_tree_paths = _attach_texts_by_digest(
        join_large_trees(steps, "left_semi"), join_large_trees(trees.texts, "left_semi")
    )
    return then(small_tree_paths).unionByName(then(large_tree_paths))


def _role_and_text() -> list[Column]:
    return [null_to_empty(name).alias(name) for name in ("role", "text")]


def _content_digest() -> Column:
    return text_digest(F.concat_ws(" ", F.length("role"), "role", "text")).alias(
        "wording"
    )


def _assign_node_ids(rows: DataFrame, workspace: Workspace) -> DataFrame:
    """Add a unique ``node`` id and materialize the result so that task retries cannot change the ids."""
    return workspace.save(rows.withColumn("node", F.monotonically_increasing_id()))


def _message_key(id_col: str) -> Column:
    """Build a null-safe join key from ``tree_id`` and ``id_col``."""
    return text_digest(
        F.expr(f"to_json(array(string(tree_id), string({id_col})))")
    ).alias("key")


def _attach_texts_by_tree(steps: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach texts to path steps using a window, which, unlike a join, can reuse the partitioning by ``tree_id``."""
    combined = steps.unionByName(texts, allowMissingColumns=True).repartition("tree_id")
    combined = combined.withColumn("wording", F.coalesce("wording", _content_digest()))
    digest_window = Window.partitionBy("tree_id", "wording")
    content_cols = {
        name: F.first(name, ignorenulls=True).over(digest_window)
        for name in ("role", "text")
    }
    return _finalize_steps(
        combined.withColumns(content_cols).filter("branch IS NOT NULL")
    )


def _attach_texts_by_digest(steps: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach texts to path steps for trees of any size, using map-side deduplication and a salted join."""
    distinct_texts = materialize(
        texts.select("role", "text").distinct().select("*", _content_digest())
    )
    return _finalize_steps(
        lookup(
            materialize(steps),
            distinct_texts,
            ["wording"],
            spread_by="node",
            how="left",
        )
    )


def _finalize_steps(steps: DataFrame) -> DataFrame:
    missing_text_error = F.raise_error(
        "the messages changed while their paths were chosen; pass a stored table"
    )
    return steps.select(
        *STEP_COLUMNS, "role", F.coalesce("text", missing_text_error).alias("text")
    )


def _select_path_steps(nodes: DataFrame, keep: int) -> DataFrame:
    """Return the ``node`` at each ``position`` of the best paths, with its ``message_id`` and ``wording``."""
    with tidy_workspace(nodes.sparkSession) as workspace:
        levels, rootless = _build_ancestor_levels(nodes, workspace)
        parents = nodes.selectExpr("up AS node").distinct()
        leaves = nodes.join(parents.union(rootless.select("node")), "node", "left_anti")
        initial_paths = leaves.selectExpr(
            "tree_id",
            "message_id",
            "node AS leaf",
            "node",
            "score AS total",
            "0L AS depth",
        )
        path_totals = _traverse_levels(
            initial_paths, levels, _jump_to_ancestor, workspace
        )

        rank_window = Window.partitionBy("tree_id").orderBy(
            F.desc("path_score"), F.desc("depth"), "message_id"
        )
        top_paths = (
            path_totals.selectExpr(
                "*", "total / (depth + 1) AS path_score", "depth + 1 AS path_length"
            )
            .withColumn("branch", F.row_number().over(rank_window))
            .filter(f"branch <= {keep}")
            .selectExpr(
                "tree_id",
                "branch",
                "path_score",
                "path_length",
                "leaf",
                "leaf AS node",
                "depth AS position",
            )
        )
        steps = workspace.save(
            _traverse_levels(top_paths, levels, _expand_with_ancestor, workspace)
        )
        return materialize(
            lookup(
                steps, nodes.select("node", "message_id", "wording"), ["node"], "leaf"
            ).drop("leaf")
        )


def _build_ancestor_levels(
    nodes: DataFrame, workspace: Workspace
) -> tuple[list[DataFrame], DataFrame]:
    """Build the levels that map each sufficiently deep ``node`` to its ancestor ``up`` and cumulative score ``gain``.

    Levels shrink until only nodes with no path to a root remain. Returns the levels and those rootless nodes.
    """
    scores = nodes.selectExpr("node AS up", "score AS gain")
    level = workspace.save(
        lookup(nodes.select("node", "up").dropna(), scores, ["up"], spread_by="node")
    )
    levels, size = [], level.count()
    while size:
        next_hop = level.selectExpr("node AS up", "up AS further", "gain AS more")
        joined = lookup(level, next_hop, ["up"], spread_by="node")
        next_level = workspace.save(
            joined.selectExpr("node", "further AS up", "gain + more AS gain")
        )
        if (next_size := next_level.count()) == size:
            break
        levels.append(level)
        level, size = next_level, next_size
    return levels, level


def _traverse_levels(
    rows: DataFrame,
    levels: list[DataFrame],
    step_fn: Callable[[DataFrame, int], DataFrame],
    workspace: Workspace,
) -> DataFrame:
    """Join ``rows`` to each level on ``node``, longest jumps first, and apply ``step_fn`` with the jump length."""
    rows = checkpoint = workspace.save(rows)
    for exponent, level in reversed(list(enumerate(levels))):
        rows = step_fn(
            lookup(rows, level, ["node"], spread_by="leaf", how="left"), 1 << exponent
        ).drop("up", "gain")
        if not is_small(level):
            rows = checkpoint = workspace.save(rows, replacing=checkpoint)
    return rows


def _jump_to_ancestor(rows: DataFrame, jump: int) -> DataFrame:
    """Advance each row to its ancestor at this level, if any, and update its total score and depth."""
    return rows.withColumns(
        {
            "node": F.coalesce("up", "node"),
            "total": F.expr("total + coalesce(gain, 0)"),
            "depth": F.expr(f"depth + IF(up IS NULL, 0, {jump}L)"),
        }
    )


def _expand_with_ancestor(rows: DataFrame, jump: int) -> DataFrame:
    """Keep each message and add a row for its ancestor ``jump`` replies up, if any."""
    stack_expr = f"stack(2, node, position, up, position - {jump}L) AS (node, position)"
    return rows.selectExpr(
        "tree_id", "branch", "path_score", "path_length", "leaf", stack_expr
    ).filter("node IS NOT NULL")
