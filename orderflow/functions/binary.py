"""Fixed-width big-endian integers in binary keys and values, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.functions.columns import col_of


def int32_be_encode(value: str | Column) -> Column:
    """Four bytes, signed 32-bit big-endian (so -5 becomes FFFFFFFB)."""
    v = col_of(value).cast("long")
    return F.unhex(F.substring(F.lpad(F.hex(v), 16, "0"), 9, 8))


def int32_be_decode(data: str | Column) -> Column:
    """Signed 32-bit big-endian integer of a 4-byte value (FFFFFFFF is -1)."""
    unsigned = F.conv(F.hex(col_of(data)), 16, 10).cast("long")
    signed = F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned)
    return signed.cast("int")


def int64_be_decode(data: str | Column) -> Column:
    """Signed 64-bit big-endian integer of an 8-byte value."""
    unsigned = F.conv(F.hex(col_of(data)), 16, 10).cast("decimal(20,0)")
    half = F.lit(str(2**63)).cast("decimal(20,0)")
    full = F.lit(str(2**64)).cast("decimal(20,0)")
    return F.when(unsigned >= half, unsigned - full).otherwise(unsigned).cast("long")


def utf8(data: str | Column) -> Column:
    """Bytes read as UTF-8 text, without failing on invalid sequences."""
    return col_of(data).cast("string")


def utf8_bytes(text: str | Column) -> Column:
    return F.encode(col_of(text), "UTF-8")
