"""Decode little-endian IEEE doubles out of WKB points with native expressions.

A WKB point is one byte-order byte, a 4-byte geometry type, then x (lon)
and y (lat) as 8-byte doubles.  The station export writes them
little-endian; the decoder reads fixed offsets and ignores the header, so
a wrong byte-order flag or an extended (SRID) header still yields the
bytes found at those offsets.  Everything stays inside whole-stage
codegen: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1-based byte offsets of the two coordinates inside a 2-D WKB point.
LON_OFFSET = 6
LAT_OFFSET = 14

_MANTISSA_MASK = (1 << 52) - 1


def _le_bits(blob: Column, offset: int) -> Column:
    """The 8 bytes at ``offset`` read as a little-endian signed 64-bit integer."""
    hexed = F.hex(F.substring(blob, offset, 8))
    # Reverse the byte order: take the 2-hex-digit pairs from last to first.
    swapped = F.concat(*[F.substring(hexed, 2 * k + 1, 2) for k in range(7, -1, -1)])
    return F.conv(swapped, 16, -10).cast("bigint")


def le_double_at(blob: Column, offset: int) -> Column:
    """Exact double from 8 little-endian bytes at 1-based ``offset``.

    NULL when the value is NULL or ends before ``offset + 7``.  The value
    is rebuilt from sign, exponent and fraction with powers of two, which
    are exact in Java, so the result equals the stored bits (signed zero,
    subnormals, infinities and NaN included).
    """
    return bits_to_double(le_bits_at(blob, offset))


def le_bits_at(blob: Column, offset: int) -> Column:
    """The 8 bytes at ``offset`` as a signed long; NULL when the value is too short."""
    return F.when(F.length(blob) >= offset + 7, _le_bits(blob, offset))


def bits_to_double(bits: Column) -> Column:
    """The IEEE-754 double whose bit pattern is the long ``bits``."""
    exponent = F.shiftright(bits, 52).bitwiseAND(0x7FF)
    fraction = bits.bitwiseAND(F.lit(_MANTISSA_MASK))
    magnitude = (
        F.when(exponent == 0, fraction.cast("double") * F.pow(F.lit(2.0), F.lit(-1074)))
        .when(exponent == 2047,
              F.when(fraction == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan"))))
        .otherwise((fraction + F.lit(1 << 52)).cast("double") * F.pow(F.lit(2.0), exponent - 1075))
    )
    return F.when(bits < 0, -magnitude).otherwise(magnitude)


def wkb_lon(blob: Column) -> Column:
    """Longitude of a 2-D WKB point read at the fixed little-endian offset."""
    return le_double_at(blob, LON_OFFSET)


def wkb_lat(blob: Column) -> Column:
    """Latitude of a 2-D WKB point read at the fixed little-endian offset."""
    return le_double_at(blob, LAT_OFFSET)
