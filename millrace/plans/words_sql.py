"""DuckDB SQL equivalents of the word count jobs."""

# Tokenize the ``text`` column. DuckDB lowercases U+0130 to a plain i, so add its combining dot explicitly.
_PIECES = (
    "string_split_regex(lower(replace(text, chr(304), 'i' || chr(775))), '[^a-z0-9_]+')"
)
_REAL_WORDS = f"list_filter({_PIECES}, lambda piece: piece <> '')"
WORD_LIST = f"""
CASE WHEN text = '' OR ({_PIECES}[1] = '' AND len({_REAL_WORDS}) > 0) THEN list_prepend('', {_REAL_WORDS})
     ELSE {_REAL_WORDS} END
"""

WORD_COUNT = f"SELECT word, count(*) AS n FROM (SELECT unnest({WORD_LIST}) AS word FROM documents) GROUP BY word"

WORD_COUNT_CHANGELOG = f"""
WITH lines AS (SELECT pos, {WORD_LIST} AS words FROM text_lines),
     occurrences AS (SELECT pos, unnest(range(len(words))) AS word_no, unnest(words) AS word FROM lines)
SELECT *, row_number() OVER (PARTITION BY word ORDER BY pos, word_no) AS n FROM occurrences
"""

WORD_COUNT_INCREMENTS = f"""
SELECT word, count(*) AS n, max(pos) AS last_pos
FROM (SELECT pos, unnest({WORD_LIST}) AS word FROM text_lines)
GROUP BY word
"""

TOP_WORDS_DAILY = f"""
WITH daily AS (
  SELECT utc_day, word, count(*) AS n
  FROM (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS utc_day, unnest({_REAL_WORDS}) AS word FROM text_lines)
  GROUP BY ALL)
SELECT d.utc_day,
       CAST(row_number() OVER (PARTITION BY d.utc_day ORDER BY d.n DESC, d.word) AS INTEGER) AS place,
       d.word, d.n, coalesce(b.n, 0) AS n_day_before
FROM daily d LEFT JOIN daily b ON b.word = d.word AND b.utc_day = d.utc_day - 1
QUALIFY place <= 20
"""
