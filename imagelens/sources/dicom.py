"""Read images from uncompressed, little-endian, single-frame greyscale DICOM files.

The decoder only outputs allowlisted attributes, and pseudonymises the patient ID with an HMAC.
"""

import hmac
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

# Attributes to extract, keyed by DICOM tag.
_TAGS = {
    (0x0002, 0x0010): "transfer_syntax",
    (0x0008, 0x0020): "study_date",
    (0x0008, 0x0030): "study_clock",
    (0x0010, 0x0020): "patient",
    (0x0010, 0x0021): "patient_issuer",
    (0x0018, 0x1000): "device_serial",
    (0x0018, 0x5101): "view_position",
    (0x0028, 0x0004): "photometric",
    (0x0028, 0x0010): "rows",
    (0x0028, 0x0011): "columns",
    (0x0028, 0x0100): "bits_allocated",
    (0x0028, 0x0101): "bits_stored",
    (0x0028, 0x0102): "high_bit",
    (0x0028, 0x0103): "signed",
    (0x7FE0, 0x0010): "pixel_data",
}
_IMPLICIT_SYNTAX = "1.2.840.10008.1.2"
_EXPLICIT_SYNTAX = "1.2.840.10008.1.2.1"

# Value representations (VRs) with a four-byte rather than a two-byte length field.
_LONG_LENGTH_VRS = {
    b"OB",
    b"OD",
    b"OF",
    b"OL",
    b"OV",
    b"OW",
    b"SQ",
    b"SV",
    b"UC",
    b"UN",
    b"UR",
    b"UT",
    b"UV",
}
_UNDEFINED_LENGTH = 0xFFFFFFFF
_ITEM_GROUP, _ITEM_ELEMENT = 0xFFFE, 0xE000
_PREAMBLE_BYTES = 128

_TEXT_FIELDS = ("study_date", "study_clock", "device_serial", "view_position")
_DECODED_FIELD_TYPES = {
    **dict.fromkeys((*_TEXT_FIELDS, "dtype", "error"), ("string", pa.string())),
    **dict.fromkeys(("height", "width", "bits_stored"), ("int", pa.int32())),
    "patient_id": ("bigint", pa.int64()),
    "pixels": ("binary", pa.binary()),
}


class _DicomDecodeError(Exception):
    """Raised when a file cannot be decoded. The message populates the `error` column."""


def read_dicom(dicom_df: DataFrame, pseudonym_key: bytes) -> DataFrame:
    """Replace `content` with decoded image and provenance columns, plus an `error` that is null on success.

    Image dimensions and bit depth are preserved. Unused bits are cleared, signed values are sign-extended,
    and MONOCHROME1 images are inverted so that higher values are brighter. Rows that fail to decode are retained.
    """

    def dicom_images(contents: pa.Array) -> pa.Array:
        struct_type = pa.struct(
            {name: arrow_type for name, (_, arrow_type) in _DECODED_FIELD_TYPES.items()}
        )
        return pa.array(
            [_decode(content.as_py() or b"", pseudonym_key) for content in contents],
            struct_type,
        )

    schema = ", ".join(
        f"{name} {spark_type}" for name, (spark_type, _) in _DECODED_FIELD_TYPES.items()
    )
    return dicom_df.withColumn(
        "file", arrow_udf(dicom_images, schema)("content")
    ).selectExpr(
        "* EXCEPT (content, file)",
        "file.patient_id",
        "file.device_serial",
        "file.view_position",
        """try_cast(regexp_replace(file.study_date || rpad(coalesce(file.study_clock, ''), 6, '0'),
            '^(....)(..)(..)(..)(..)(..)$', '$1-$2-$3 $4:$5:$6') AS timestamp_ntz) AS study_time""",
        "file.height",
        "file.width",
        "if(file.error IS NULL, 1, NULL) AS channels",
        "file.dtype",
        "file.bits_stored",
        "file.pixels",
        "file.error",
    )


def _decode(content: bytes, pseudonym_key: bytes) -> dict:
    row = {}
    try:
        attrs = _parse_attributes(content)
        row.update(
            {name: _decode_text(attrs.get(name, b"")) or None for name in _TEXT_FIELDS}
        )
        if raw_patient_id := _decode_text(attrs.get("patient", b"")):
            qualified_id = f"{_decode_text(attrs.get('patient_issuer', b''))}\\{raw_patient_id}".encode()
            row["patient_id"] = (
                int.from_bytes(hmac.digest(pseudonym_key, qualified_id, "sha256")[:8])
                >> 1
            )
        row.update(_decode_image(attrs))
    except _DicomDecodeError as error:
        row["error"] = str(error)
    except struct.error:
        row["error"] = "truncated"
    return row


def _parse_attributes(content: bytes) -> dict[str, bytes]:
    """Return the raw values of the attributes in `_TAGS`, skipping any nested in sequences."""
    if content[_PREAMBLE_BYTES : _PREAMBLE_BYTES + 4] != b"DICM":
        raise _DicomDecodeError("not_dicom")
    attrs, offset, depth = {}, _PREAMBLE_BYTES + 4, 0
    while offset < len(content):
        group, element, length = struct.unpack_from("<HHI", content, offset)
        syntax = (
            _EXPLICIT_SYNTAX
            if group == 0x0002
            else _decode_text(attrs.get("transfer_syntax", b""))
        )
        if syntax not in (_IMPLICIT_SYNTAX, _EXPLICIT_SYNTAX):
            raise _DicomDecodeError("unsupported_transfer_syntax")
        if syntax == _EXPLICIT_SYNTAX and group != _ITEM_GROUP:
            vr, length = struct.unpack_from("<2sH", content, offset + 4)
            if vr in _LONG_LENGTH_VRS:
                offset += 4
                (length,) = struct.unpack_from("<I", content, offset + 4)
        offset += 8
        if length == _UNDEFINED_LENGTH:
            depth += 1
        elif group == _ITEM_GROUP and element != _ITEM_ELEMENT:
            depth -= 1
        else:
            if depth == 0 and (group, element) in _TAGS:
                (attrs[_TAGS[group, element]],) = struct.unpack_from(
                    f"{length}s", content, offset
                )
            offset += length
    return attrs


def _decode_image(attrs: dict[str, bytes]) -> dict:
    layout_fields = (
        "rows",
        "columns",
        "bits_allocated",
        "bits_stored",
        "high_bit",
        "signed",
    )
    if not all(
        attrs.get(name) for name in (*layout_fields, "photometric", "pixel_data")
    ):
        raise _DicomDecodeError("no_image")
    height, width, bits_allocated, bits_stored, high_bit, signed = (
        int.from_bytes(attrs[name][:2], "little") for name in layout_fields
    )
    photometric = _decode_text(attrs["photometric"])
    is_monochrome = photometric in ("MONOCHROME1", "MONOCHROME2")
    if not (
        is_monochrome
        and bits_allocated in (8, 16)
        and 0 < bits_stored <= high_bit + 1 <= bits_allocated
    ):
        raise _DicomDecodeError("unsupported_pixel_format")
    n_bytes = height * width * bits_allocated // 8
    if n_bytes == 0 or len(attrs["pixel_data"]) != n_bytes + n_bytes % 2:
        raise _DicomDecodeError("bad_length")

    dtype = np.dtype(f"<{'i' if signed else 'u'}{bits_allocated // 8}")
    raw_pixels = np.frombuffer(attrs["pixel_data"], dtype, height * width)
    # The left shift drops unused high bits; the right shift drops unused low bits and sign-extends.
    pixels = (
        raw_pixels << (bits_allocated - 1 - high_bit) >> (bits_allocated - bits_stored)
    )
    if photometric == "MONOCHROME1":
        pixels = ~pixels if signed else (1 << bits_stored) - 1 - pixels
    return {
        "height": height,
        "width": width,
        "dtype": dtype.name,
        "bits_stored": bits_stored,
        "pixels": pixels.astype(dtype).tobytes(),
    }


def _decode_text(value: bytes) -> str:
    return value.decode("latin-1").strip(" \0")
