"""Predicates and hashes over raw pixel bytes, all evaluated in the JVM.

They read the columns `pixels`, `height`, `width`, `channels` and `dtype`. Predicates never return null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, sha1

from imagelens.spec import (
    BYTES_PER_VALUE,
    STANDARD_DTYPE,
    STANDARD_PIXELS,
    STANDARD_SIDE,
)

_VALUE_BYTES = "CASE dtype {} END".format(
    " ".join(f"WHEN '{dtype}' THEN {size}" for dtype, size in BYTES_PER_VALUE.items())
)
_HAS_PIXELS = "coalesce(length(pixels) > 0, false)"
_VALID_SHAPE = "coalesce(height >= 1 AND width >= 1 AND channels >= 1, false)"
_KNOWN_DTYPE = f"({_VALUE_BYTES} IS NOT NULL)"
# Multiply as doubles because extreme dimensions would overflow any integer type.
_VALID_BYTE_LENGTH = f"coalesce(double(height) * width * channels * {_VALUE_BYTES} = length(pixels), false)"
_DECODABLE = f"({_VALID_SHAPE} AND {_VALID_BYTE_LENGTH})"
# A float32 is NaN or infinite when its eight exponent bits are all set. In little-endian order they
# are the top bit of the third byte and the low seven bits of the fourth.
_NON_FINITE = f"({_DECODABLE} AND dtype = 'float32' AND hex(pixels) RLIKE '^(?:.{{8}})*?.{{4}}[89A-F].[7F]F')"
_READABLE = f"({_DECODABLE} AND NOT {_NON_FINITE})"
_STANDARD_SHAPE = (
    f"(height <=> {STANDARD_SIDE} AND width <=> {STANDARD_SIDE} AND channels <=> 1)"
)
_STANDARD_FORMAT = f"({_STANDARD_SHAPE} AND dtype <=> '{STANDARD_DTYPE}')"


def is_decodable() -> Column:
    """Check that the shape is valid, the dtype is known and the byte length matches both."""
    return expr(_DECODABLE)


def has_non_finite_pixels() -> Column:
    """Check whether the image is decodable but contains NaN or infinity."""
    return expr(_NON_FINITE)


def is_readable() -> Column:
    """Check that the image is decodable and all its values are finite."""
    return expr(_READABLE)


def has_standard_shape() -> Column:
    """Check that the declared shape matches the standard shape."""
    return expr(_STANDARD_SHAPE)


def has_standard_format() -> Column:
    """Check that the declared shape and dtype match the standard format, without reading `pixels`."""
    return expr(_STANDARD_FORMAT)


def is_standard() -> Column:
    """Check that the image is readable and in the standard format."""
    return expr(f"{_STANDARD_FORMAT} AND length(pixels) <=> {STANDARD_PIXELS}")


def pixel_defects() -> dict[str, Column]:
    """Return a predicate for each defect that makes an image unreadable, keyed by defect name."""
    return {
        "no_pixels": expr(f"NOT {_HAS_PIXELS}"),
        "bad_shape": expr(f"NOT {_VALID_SHAPE}"),
        "bad_dtype": expr(f"NOT {_KNOWN_DTYPE}"),
        "bad_length": expr(
            f"{_HAS_PIXELS} AND {_VALID_SHAPE} AND {_KNOWN_DTYPE} AND NOT {_VALID_BYTE_LENGTH}"
        ),
        "non_finite": expr(_NON_FINITE),
    }


def pixel_sha1() -> Column:
    """Return the SHA-1 of the pixel bytes only, so identical bytes match regardless of shape."""
    return sha1("pixels")


def content_hash() -> Column:
    """Return the SHA-256 of the pixel bytes plus a format suffix such as `|28x28x1|uint8`, or null if unreadable."""
    hash_input = "concat(pixels, binary(concat('|', height, 'x', width, 'x', channels, '|', dtype)))"
    return expr(f"CASE WHEN {_READABLE} THEN sha2({hash_input}, 256) END")
