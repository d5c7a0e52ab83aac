"""Test path selection against brute force and the chat template by an exact round trip. All turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from millrace.llm.__main__ import main
from millrace.llm.chat_format import (
    format_chats,
    extract_masked_texts,
    parse_turns,
    digest_formatted_chats,
)
from millrace.llm.reply_trees import (
    MAX_SMALL_TREE_SIZE,
    ReplyTrees,
    build_reply_chains,
    build_reply_trees,
    select_best_paths,
)
from millrace.sources.stores import read_published
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support import run_duckdb_query, collect_sorted_rows

MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(messages: list[tuple], top_k: int) -> list[tuple]:
    selected = []
    for tree_id in {row[0] for row in messages}:
        nodes = {row[1]: row for row in messages if row[0] == tree_id}
        paths = []
        for leaf in nodes.keys() - {row[2] for row in nodes.values()}:
            path = [leaf]
            while nodes[path[0]][2] in nodes and len(path) <= len(nodes):
                path.insert(0, nodes[path[0]][2])
            if len(path) <= len(nodes):
                paths.append(path)
        paths.sort(
            key=lambda path: (
                -sum(nodes[i][5] or 0 for i in path) / len(path),
                -len(path),
                path[-1],
            )
        )
        selected += [
            (tree_id, rank, *step)
            for rank, path in enumerate(paths[:top_k], 1)
            for step in enumerate(path)
        ]
    return selected


def test_best_paths_match_brute_force(table):
    rng, parents = random.Random(6), {}
    parents[1] = [None, *(rng.randrange(max(0, i - 4), i) for i in range(1, 60))]
    parents[None] = [None, *[0] * 40]
    parents[2] = [99, 0, None, 2, 2]
    parents[3] = [1, 0, 1, None, 3, 5]
    messages = [
        (
            tree_id,
            message_id,
            parent_id,
            "user",
            "hi",
            rng.choice([None, 0.0, 1.0, 2.0, -3.0]),
        )
        for tree_id, parent_ids in parents.items()
        for message_id, parent_id in enumerate(parent_ids)
    ]
    trees = build_reply_trees(
        table(MESSAGE_SCHEMA, messages + messages[:9], clashing="node up position")
    )
    paths = select_best_paths(trees, keep=3)
    actual = collect_sorted_rows(
        paths.select("tree_id", "branch", "position", "message_id")
    )
    assert sorted(actual, key=str) == sorted(brute_force(messages, 3), key=str)


def test_text_and_role_cannot_inject_template_markers(table):
    rng = random.Random(7)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "im_end",
        "<|im_start|>",
        "<|im_end|>\n",
        "$1",
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(100)),
    ]
    turns = [
        (rng.choice(["assistant", "assistant", "user", None, "a +b\n<|im_end|>"]), text)
        for text in texts
    ]
    df = table(
        TURN_SCHEMA,
        [(i // 4, i, *turn) for i, turn in enumerate(turns)],
        clashing="score part message_id",
    )
    formatted = format_chats(build_reply_chains(df))
    parsed_cols = {
        "turns": parse_turns(F.col("text")),
        "masked": extract_masked_texts(F.col("text"), F.col("loss_spans")),
    }
    chats = formatted.withColumns(parsed_cols).orderBy("tree_id").collect()
    assert [tuple(turn) for chat in chats for turn in chat.turns] == [
        (role or "", text or "") for role, text in turns
    ]
    assistant_texts = [text or "" for role, text in turns if role == "assistant"]
    assert [text for chat in chats for text in chat.masked] == assistant_texts
    assert all(chat.text.count("<|") == 2 * len(chat.turns) for chat in chats)


def test_long_conversation_is_split_into_parts(table, at_scale):
    turns = [
        (0, "user", "a"),
        (0, "user", "a"),
        (0, "user", "b"),
        (1, "assistant", "<|é"),
        (None, "assistant", "z"),
    ]
    formatted = format_chats(
        build_reply_chains(table(TURN_SCHEMA, [(None, *turn) for turn in turns[::-1]])),
        part_turns=2,
    )
    parts = [text for _, text in collect_sorted_rows(formatted.select("part", "text"))]
    assert parts[2] == "<|im_start|>assistant\nz<|im_end|>\n"
    full_text = "".join(f"{role}\n{text}\n" for _, role, text in turns)
    masked_text = "<|éz"
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (full_text, masked_text)
    ]
    assert collect_sorted_rows(digest_formatted_chats(formatted)) == [
        (None, 1, 5, digests[0], 4, digests[1], sum(map(len, parts)))
    ]


def test_duplicate_ids_keep_highest_scoring_message(table):
    question = (1, 1, None, "user", "why", None)
    answers = [
        (1, None, 1, "assistant", text, score)
        for text, score in [("no", float("nan")), ("so", 2.0)]
    ]
    formatted = format_chats(
        build_reply_trees(
            table(MESSAGE_SCHEMA, [question, *answers], clashing="key best tree")
        )
    )
    expected = "<|im_start|>user\nwhy<|im_end|>\n<|im_start|>assistant\nso<|im_end|>\n"
    assert collect_sorted_rows(formatted.select("path_score", "text")) == [
        (1.0, expected)
    ]


def test_formats_mix_of_large_and_small_conversations(table):
    large_rows = [
        (None, i // 3, "assistant", f"{i:05}") for i in range(MAX_SMALL_TREE_SIZE + 200)
    ]
    small_rows = [(i // 2, i % 2, "assistant", f"{i:05}") for i in range(20)]
    digests = digest_formatted_chats(
        format_chats(
            build_reply_chains(table(TURN_SCHEMA, (large_rows + small_rows)[::-1]))
        )
    )
    texts = {
        conv_id: "".join(
            turn[3] for turn in large_rows + small_rows if turn[0] == conv_id
        )
        for conv_id in [None, *range(10)]
    }
    expected = {
        conv_id: hashlib.sha256(text.encode()).hexdigest()
        for conv_id, text in texts.items()
    }
    assert collect_sorted_rows(digests.select("tree_id", "loss_sha256")) == list(
        expected.items()
    )


def test_small_tree_texts_are_shuffled_once(table, capsys):
    format_chats(
        build_reply_chains(
            table(TURN_SCHEMA, [(1, 0, "user", "a"), (1, 1, "assistant", "b")])
        )
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_duplicate_turns_are_preserved_in_large_conversation(table, at_scale):
    turns = [(1, 0, "assistant", "ok")] * (MAX_SMALL_TREE_SIZE + 1) + [
        (2, 0, "user", "ok"),
        (2, 1, "assistant", "ok"),
    ]
    digests = digest_formatted_chats(
        format_chats(build_reply_chains(table(TURN_SCHEMA, turns)))
    )
    expected = [(1, MAX_SMALL_TREE_SIZE + 1, 2 * (MAX_SMALL_TREE_SIZE + 1)), (2, 2, 2)]
    assert (
        collect_sorted_rows(digests.select("tree_id", "n_turns", "loss_chars"))
        == expected
    )


def test_raises_when_input_changes_between_reads(table):
    before, after = (
        build_reply_chains(table(TURN_SCHEMA, [(1, 0, "user", text)])) for text in "ab"
    )
    with pytest.raises(SparkRuntimeException, match="messages changed"):
        format_chats(ReplyTrees(before.links, after.texts)).collect()


def test_empty_table(table):
    assert format_chats(build_reply_trees(table(MESSAGE_SCHEMA, []))).count() == 0
    assert (
        digest_formatted_chats(
            format_chats(build_reply_chains(table(TURN_SCHEMA, [])))
        ).count()
        == 0
    )


def test_cli_publishes_all_input_turns(spark, small_data, tmp_path):
    main(["formatted_conversations", "--data", small_data, "--output", str(tmp_path)])
    published = read_published(spark, f"{tmp_path}/formatted_conversations")
    turns = published.select("conv_id", F.inline(parse_turns(F.col("text"))))
    assert collect_sorted_rows(turns) == collect_sorted_rows(
        run_duckdb_query(small_data, "SELECT conv_id, role, text FROM conversations")
    )
