"""Encoders and decoders for primitive keys and values: UTF-8 strings and 8-byte big-endian integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_text(data: str) -> Column:
    """Decode UTF-8 bytes to a string, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.col(data).cast("string"))


def encode_text(text: Column | str) -> Column:
    return (F.col(text) if isinstance(text, str) else text).cast("binary")


def decode_long(data: Column | str) -> Column:
    """Decode a signed 8-byte big-endian integer. Returns null for any other length."""
    return F.when(F.octet_length(data) == 8, F.conv(F.hex(data), 16, -10).cast("long"))


def encode_long(number: Column | str) -> Column:
    return F.unhex(F.lpad(F.hex(number), 16, "0"))
