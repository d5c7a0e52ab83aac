"""Word tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of ASCII letters, digits and underscores. Anything else, including accented letters, is a separator.
WORD_PATTERN = r"\w+"
# Matches a leading empty token when the text is empty or has a separator before its first word.
EMPTY_WORD_PATTERN = r"\A(?=\z|\W++\w)"


def words(text: Column | str, with_empty_word: bool = True) -> Column:
    """Split text into lowercase words, preserving order. Returns null for null input."""
    pattern = (
        f"{WORD_PATTERN}|{EMPTY_WORD_PATTERN}" if with_empty_word else WORD_PATTERN
    )
    return F.regexp_extract_all(_lower(text), F.lit(pattern), 0)


def initial(text: Column | str) -> Column:
    """Return the first code point, lowercased to exactly one code point, or an empty string for empty input."""
    return F.substring(_lower(F.substring(text, 1, 1)), 1, 1)


def _lower(text: Column | str) -> Column:
    """Lowercase using Unicode rules. Without a collation, Spark would use the JVM's locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY").cast("string")
