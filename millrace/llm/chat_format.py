"""Format conversations with a chat template and loss mask, and parse them back.

A turn consists of ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and another newline. To prevent
special-token injection, a backslash is inserted after each ``<`` that precedes ``|`` or a backslash, and roles are
URL-encoded. Both encodings are reversible.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.llm.frames import null_to_empty
from millrace.llm.reply_trees import ReplyTrees, select_best_paths

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 1024
DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
DIGEST_BATCH_SIZE = 1000


def format_chats(
    trees: ReplyTrees,
    top_k: int = 1,
    target_role: str = "assistant",
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Format the ``top_k`` best paths of each reply tree, as chosen by :func:`select_best_paths`.

    Returns ``tree_id``, ``branch``, ``part``, ``n_parts``, ``path_score``, ``text`` and ``loss_spans``: the
    half-open code point ranges of the ``target_role`` messages in ``text``. A null role or text is treated as empty.
    Each conversation is one row with ``part`` 0, unless it exceeds ``part_turns`` turns and is split across rows.
    """
    return select_best_paths(
        trees,
        top_k,
        then=lambda paths: _apply_chat_template(paths, target_role, part_turns),
    )


def _apply_chat_template(
    paths: DataFrame, target_role: str, part_turns: int
) -> DataFrame:
    header = F.concat(
        F.lit(TURN_START), F.url_encode(null_to_empty("role")), F.lit("\n")
    )
    turns = paths.withColumns(
        {
            "part": F.expr(f"position DIV {part_turns}"),
            "n_parts": F.expr(f"(path_length - 1) DIV {part_turns} + 1"),
            "body": escape(null_to_empty("text")),
        }
    )
    keys = ["tree_id", "branch", "part", "n_parts"]
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    span = F.expr("struct(body_end - length(body) AS start, body_end AS end)")
    return (
        turns.withColumn("turn", F.concat(header, "body", F.lit(TURN_END)))
        .withColumn(
            "body_end", F.sum(F.length("turn")).over(running_window) - len(TURN_END)
        )
        .groupBy(*keys, "path_score")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(position, turn))).turn, '') AS text"
            ),
            F.sort_array(
                F.collect_list(F.when(F.col("role") == target_role, span))
            ).alias("loss_spans"),
        )
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=[|\\])", r"<\\")


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of turns, each a struct of ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        newline_pos = F.instr(turn, "\n")
        body = turn.substr(
            newline_pos + 1, F.length(turn) - newline_pos - len(TURN_END)
        )
        return F.struct(
            F.url_decode(F.substring_index(turn, "\n", 1)).alias("role"),
            unescape(body).alias("text"),
        )

    return F.transform(
        F.filter(F.split(text, rf"\Q{TURN_START}\E"), lambda _, index: index > 0),
        parse_turn,
    )


def extract_masked_texts(text: Column, spans: Column) -> Column:
    """Return the unescaped text covered by each span of a loss mask."""
    return F.transform(
        spans,
        lambda span: unescape(
            text.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )


def digest_formatted_chats(formatted_chats: DataFrame) -> DataFrame:
    """Compute each conversation's digests from only its formatted text and loss mask, for comparison with the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline; ``loss_sha256`` hashes the masked
    text. Only multi-part conversations are shuffled, and their parts are hashed incrementally, never concatenated.
    """
    keys = ["tree_id", "branch"]
    schema = StructType(
        formatted_chats.select(*keys).schema.fields
        + StructType.fromDDL(DIGEST_SCHEMA).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_sorted_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = (row for batch in batches for row in batch.to_pylist())
        conversations = groupby(parts, lambda part: {key: part[key] for key in keys})
        digests = (
            key | _digest_parts(conversation_parts)
            for key, conversation_parts in conversations
        )
        while digest_rows := list(islice(digests, DIGEST_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(digest_rows, arrow_schema)

    parts = formatted_chats.select(
        *keys,
        "part",
        "n_parts",
        parse_turns(F.col("text")).alias("turns"),
        F.array_join(
            extract_masked_texts(F.col("text"), F.col("loss_spans")), ""
        ).alias("masked"),
        F.length("text").alias("n_chars"),
    )
    multipart_chats = (
        parts.where("n_parts > 1")
        .repartition(*keys)
        .sortWithinPartitions(*keys, "part")
    )
    return (
        parts.where("n_parts = 1")
        .union(multipart_chats)
        .mapInArrow(digest_sorted_partition, schema)
    )


def _digest_parts(parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        turns_hash.update(
            "".join(
                f"{turn['role']}\n{turn['text']}\n" for turn in part["turns"]
            ).encode()
        )
        loss_hash.update(part["masked"].encode())
        counts["n_turns"] += len(part["turns"])
        counts["loss_chars"] += len(part["masked"])
        counts["formatted_chars"] += part["n_chars"]
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
