"""Strict JSON parsing and validation.

``from_json`` ignores trailing garbage and coerces numbers to strings. This module requires the input to be
exactly one standard JSON value, and each member to already have the requested JSON type.

Strict validation takes several parses. However, most records are *plain*: they contain only the expected
members, in the expected order. A single regex proves such a record well-formed, which makes the
regular parser safe to use, so decoders fall back to strict parsing only for the remaining records.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The JSON standard sets no limits, but the parser defaults to at most 1,000 nesting levels or digits.
UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)

# Regex fragments of the JSON grammar. Possessive quantifiers keep matching linear and avoid recursion.
WHITESPACE_PATTERN = r"[ \t\r\n]*+"
STRING_BODY_PATTERN = (
    r'[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+'
)
QUOTED_STRING_PATTERN = f'"{STRING_BODY_PATTERN}"'
# Up to 18 digits always fit in 64 bits; longer numbers fall back to strict parsing.
SHORT_INTEGER_PATTERN = "-?(?:0|[1-9][0-9]{0,17})"

# No JSON value starts with this character.
STRING_MARKER = "_"


def parse(text: Column, schema: str) -> Column:
    """Parse the first JSON value in ``text``. For duplicate keys, a struct keeps the last value."""
    return F.from_json(text, schema, STRICT_JSON_OPTIONS | UNLIMITED_PARSER_OPTIONS)


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one standard JSON value.

    Only a single complete value is valid both as a member value and as array content. In both wrappers the text
    is followed by its own digest, which the parser reaches only if it skips over the text without an error.
    """
    digest = F.md5(text)

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped = F.concat(
            F.lit(f'{{"text":{prefix}'),
            text,
            F.lit(f'{suffix},"digest":"'),
            digest,
            F.lit('"}'),
        )
        return parse(wrapped, "digest string")["digest"] == digest

    return F.coalesce(
        parses_when_wrapped("", "") & parses_when_wrapped("[", "]"), F.lit(False)
    )


def mark_strings(text: Column) -> Column:
    """Prefix every string in a JSON document, including member names, with ``STRING_MARKER``.

    For a string field, Spark returns the content of a JSON string but the raw JSON of any other value.
    The marker distinguishes the two, so the resulting *tokens* preserve their JSON type.
    """
    return F.regexp_replace(text, f'"({STRING_BODY_PATTERN})"', f'"{STRING_MARKER}$1"')


def extract_member_tokens(marked_json: Column, names: Collection[str]) -> Column:
    """Return a struct of tokens for the named members of a marked object. Missing or null members are null."""
    tokens = parse(
        marked_json, ", ".join(f"{STRING_MARKER}{name} string" for name in names)
    )
    return tokens.cast(f"struct<{', '.join(f'`{name}` string' for name in names)}>")


def extract_all_member_tokens(
    marked_json: Column, nested_names: Collection[str]
) -> Column:
    """Return a map of tokens for all members of a marked object, including unknown and duplicate ones.

    Spark cannot produce a token for a value nested more than 1,000 levels deep. In that case, each member is
    first pruned to the fields in ``nested_names``.
    """
    nested_fields = ", ".join(f"{STRING_MARKER}{name}: string" for name in nested_names)
    pruned_json = F.to_json(parse(marked_json, f"map<string, struct<{nested_fields}>>"))
    return F.coalesce(
        *[parse(text, "map<string, string>") for text in (marked_json, pruned_json)]
    )


def unmarked(token: Column) -> Column:
    """Strip the marker from a string token. Returns null for any other token type."""
    return F.when(token.startswith(STRING_MARKER), F.substr(token, F.lit(2)))


def _parse_integer(token: Column) -> Column:
    return F.when(token.rlike(r"\A-?[0-9]+\z"), token.try_cast("long"))


def _parse_number(token: Column) -> Column:
    # The parser returns a quoted "Infinity" for numbers that overflow a double.
    return F.btrim(token, F.lit('"')).try_cast("double")


def _parse_string_array(token: Column) -> Column:
    elements = F.transform(parse(token, "array<string>"), unmarked)
    return F.when(F.forall(elements, F.isnotnull), elements)


@dataclass(frozen=True)
class JsonType:
    """The required JSON type of a member. ``from_token`` returns null for a token of any other type."""

    spark_type: str
    plain_pattern: str
    from_token: Callable[[Column], Column]


STRING = JsonType("string", QUOTED_STRING_PATTERN, unmarked)
INTEGER = JsonType("long", SHORT_INTEGER_PATTERN, _parse_integer)
NUMBER = JsonType(
    "double", rf"{SHORT_INTEGER_PATTERN}(?:\.[0-9]{{1,30}})?", _parse_number
)
STRING_LIST = JsonType(
    "array<string>",
    rf"\[{WHITESPACE_PATTERN}(?:{QUOTED_STRING_PATTERN}(?:{WHITESPACE_PATTERN},{WHITESPACE_PATTERN}{QUOTED_STRING_PATTERN})*+)?{WHITESPACE_PATTERN}\]",
    _parse_string_array,
)


def object_pattern(members: Mapping[str, str]) -> str:
    """Build a regex matching an object with exactly the given members and value patterns, in order."""
    body = ",".join(
        f'{WHITESPACE_PATTERN}"{name}"{WHITESPACE_PATTERN}:{WHITESPACE_PATTERN}{value}{WHITESPACE_PATTERN}'
        for name, value in members.items()
    )
    return rf"\{{{body}\}}"


def anchor_pattern(pattern: str) -> str:
    return rf"\A{WHITESPACE_PATTERN}(?:{pattern}){WHITESPACE_PATTERN}\z"
