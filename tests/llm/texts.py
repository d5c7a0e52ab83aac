"""Synthetic texts for the corpus tests. Some are intentionally malformed."""

import random
import re

DOC_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "!!!",
    "a",
    "a\x00b",
    "It's <|endoftext|> and <s>, we'll see",
    "İstanbul ΟΔΟΣ ǅ ẞ ½² é ﬁ",
    "▁▁ a▁b  ",
    "\x85a\xa0b\x1c c",
    "日本語のテキスト" * 90,
    "\U0001f600\U0010fffd x",
    " " * 1500 + "indented",
    "ab" * 2000,
    "many words make a very long text " * 40_000,
]


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Assign ids to `texts` and `EDGE_CASE_TEXTS`, then append a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (1, texts[2]), (None, texts[0])]
