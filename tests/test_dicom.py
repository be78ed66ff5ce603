"""Tests for DICOM decoding. All patient data, keys and corrupt files are synthetic."""

import datetime
import struct

import numpy as np

from imagelens.sources.dicom import read_dicom
from imagelens.sources.tables import create_literal_df
from tests.support import collect_rows

IMPLICIT = "1.2.840.10008.1.2"
EXPLICIT = "1.2.840.10008.1.2.1"
JPEG = "1.2.840.10008.1.2.4.50"
GREYSCALE_PIXELS = np.array([[0, 1, 4095], [7, 2048, 100]], np.uint16)


def element(
    group: int,
    number: int,
    vr: bytes | None,
    value: bytes,
    undefined_length: bool = False,
) -> bytes:
    value += b"\0" * (len(value) % 2)
    length = 0xFFFFFFFF if undefined_length else len(value)
    if vr is None:
        return struct.pack("<HHI", group, number, length) + value
    return (
        struct.pack(
            "<HH2sxxI" if vr in (b"OW", b"SQ") else "<HH2sH", group, number, vr, length
        )
        + value
    )


def make_dicom(
    pixels=GREYSCALE_PIXELS,
    stored=12,
    high_bit=None,
    syntax=EXPLICIT,
    photometric="MONOCHROME2",
    patient="P-1",
    day="20250707",
):
    def encode_attribute(
        group: int, number: int, vr: bytes, value: bytes, undefined_length: bool = False
    ) -> bytes:
        return element(
            group, number, None if syntax == IMPLICIT else vr, value, undefined_length
        )

    sequence_item = element(
        0xFFFE,
        0xE000,
        None,
        encode_attribute(0x0010, 0x0020, b"LO", b"NESTED")
        + element(0xFFFE, 0xE00D, None, b""),
        True,
    )
    pixel_attributes = {
        0x0010: pixels.shape[0],
        0x0011: pixels.shape[1],
        0x0100: 8 * pixels.itemsize,
        0x0101: stored,
        0x0102: high_bit or stored - 1,
        0x0103: pixels.dtype.kind == "i",
    }
    return b"".join(
        [
            bytes(128) + b"DICM",
            element(0x0002, 0x0010, b"UI", syntax.encode()),
            encode_attribute(0x0008, 0x0020, b"DA", day.encode()),
            encode_attribute(0x0008, 0x0030, b"TM", b"0930"),
            encode_attribute(0x0010, 0x0010, b"PN", b"Sample^Name"),
            encode_attribute(0x0010, 0x0020, b"LO", patient.encode()),
            encode_attribute(
                0x0010,
                0x1002,
                b"SQ",
                sequence_item + element(0xFFFE, 0xE0DD, None, b""),
                True,
            ),
            encode_attribute(0x0018, 0x5101, b"CS", b"PA"),
            encode_attribute(0x0028, 0x0004, b"CS", photometric.encode()),
            *(
                encode_attribute(0x0028, number, b"US", struct.pack("<H", value))
                for number, value in pixel_attributes.items()
            ),
            encode_attribute(0x7FE0, 0x0010, b"OW", pixels.tobytes()),
        ]
    )


def decode_dicom_files(
    spark, *contents: bytes | None, key: bytes = b"made-up key"
) -> list[dict]:
    return collect_rows(
        read_dicom(
            create_literal_df(
                spark, list(enumerate(contents)), "place int, content binary"
            ),
            key,
        ).orderBy("place")
    )


def test_decodes_pixels_at_native_size_and_bit_depth(spark):
    signed = np.array([[-2048, -1, 2047]], np.int16)
    odd_length = np.array([[1, 2, 255]], np.uint8)
    cases = [
        (make_dicom(), GREYSCALE_PIXELS),
        (make_dicom(syntax=IMPLICIT), GREYSCALE_PIXELS),
        (make_dicom(GREYSCALE_PIXELS | 0xA000), GREYSCALE_PIXELS),
        (make_dicom(GREYSCALE_PIXELS << 4 | 3, high_bit=15), GREYSCALE_PIXELS),
        (make_dicom(GREYSCALE_PIXELS * 16, stored=16), GREYSCALE_PIXELS * 16),
        (make_dicom(photometric="MONOCHROME1"), 4095 - GREYSCALE_PIXELS),
        (make_dicom(signed & 0x0FFF), signed),
        (make_dicom(signed, photometric="MONOCHROME1"), -1 - signed),
        (make_dicom(odd_length, stored=8), odd_length),
    ]
    for row, (_, expected) in zip(
        decode_dicom_files(spark, *(content for content, _ in cases)),
        cases,
        strict=True,
    ):
        assert (row["height"], row["width"], row["channels"]) == (*expected.shape, 1)
        assert (row["dtype"], row["pixels"], row["error"]) == (
            expected.dtype.name,
            expected.tobytes(),
            None,
        )
        assert (row["study_time"], row["view_position"]) == (
            datetime.datetime(2025, 7, 7, 9, 30),
            "PA",
        )


def test_output_identifies_patients_only_by_keyed_pseudonym(spark):
    first, same_patient, other_patient, missing_patient = decode_dicom_files(
        spark,
        make_dicom(),
        make_dicom(syntax=IMPLICIT),
        make_dicom(patient="P-2"),
        make_dicom(patient="", day="20251399"),
    )
    assert (
        first["patient_id"] == same_patient["patient_id"] != other_patient["patient_id"]
    )
    assert (
        first["patient_id"]
        != decode_dicom_files(spark, make_dicom(), key=b"another made-up key")[0][
            "patient_id"
        ]
    )
    assert (
        missing_patient["patient_id"],
        missing_patient["study_time"],
        missing_patient["error"],
    ) == (None, None, None)
    assert not any(
        identifier in repr(first) for identifier in ("P-1", "Sample", "NESTED")
    )


def test_undecodable_files_return_rows_with_error_codes(spark):
    error_cases = [
        (None, "not_dicom"),
        (b"<html>", "not_dicom"),
        (make_dicom()[:-1], "truncated"),
        (make_dicom()[:134], "truncated"),
        (make_dicom()[:132], "no_image"),
        (make_dicom(syntax=JPEG), "unsupported_transfer_syntax"),
        (make_dicom(photometric="RGB"), "unsupported_pixel_format"),
        (make_dicom(stored=17), "unsupported_pixel_format"),
        (make_dicom(np.stack([GREYSCALE_PIXELS] * 2, axis=-1)), "bad_length"),
    ]
    rows = decode_dicom_files(spark, *(content for content, _ in error_cases))
    assert [(row["error"], row["pixels"]) for row in rows] == [
        (error, None) for _, error in error_cases
    ]
