"""Tests for per-image statistics, readability and hashes."""

import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra import numpy as arrays

from imagelens.functions.pixels import content_hash, is_readable
from imagelens.operators.profile import profile_images
from imagelens.spec import BYTES_PER_VALUE, STATISTIC_COLUMNS
from tests.support import make_df, make_image_row, picture, collect_rows

image_strategy = arrays.arrays(
    st.sampled_from(list(BYTES_PER_VALUE)), arrays.array_shapes(min_dims=2, max_dims=3)
)


def compute_profiles(spark, pixel_arrays) -> list[dict]:
    images_df = make_df(
        spark,
        "images",
        [
            make_image_row("train", index, 0, pixels)
            for index, pixels in enumerate(pixel_arrays)
        ],
    )
    images_df = images_df.withColumns(
        {"readable": is_readable(), "content_hash": content_hash()}
    )
    return collect_rows(profile_images(images_df.coalesce(1), may_repeat=False))


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(image_strategy, min_size=20, max_size=40))
def test_statistics_match_numpy(spark, pixel_arrays):
    for pixels, profile in zip(
        pixel_arrays, compute_profiles(spark, pixel_arrays), strict=True
    ):
        assert profile["pixel_sha1"] == hashlib.sha1(pixels.tobytes()).hexdigest()
        assert profile["readable"] == np.isfinite(pixels).all()
        if not profile["readable"]:
            assert [
                profile[column] for column in (*STATISTIC_COLUMNS, "content_hash")
            ] == [None] * 8
            continue
        pixels_f64 = pixels.astype(np.float64)
        assert profile["mean_intensity"] == pytest.approx(pixels_f64.mean())
        assert profile["std_intensity"] == pytest.approx(pixels_f64.std())
        assert profile["median_intensity"] == np.median(pixels_f64)
        for column, extreme in (
            ("min_intensity", pixels_f64.min()),
            ("max_intensity", pixels_f64.max()),
        ):
            assert profile[column] == max(-(2**63), min(math.trunc(extreme), 2**63 - 1))
        assert profile["frac_black"] == (pixels == 0).mean()
        assert profile["frac_white"] == (
            None
            if pixels.dtype.kind == "f"
            else (pixels == np.iinfo(pixels.dtype).max).mean()
        )


def test_profile_matches_known_values(spark):
    pixels = np.array([[0, 0], [255, 255]], np.uint8)
    (profile,) = compute_profiles(spark, [pixels])
    assert [profile[column] for column in STATISTIC_COLUMNS] == [
        127.5,
        127.5,
        0,
        255,
        127.5,
        0.5,
        0.5,
    ]
    assert profile["image_id"] == "train_00000"
    assert (
        profile["content_hash"]
        == hashlib.sha256(pixels.tobytes() + b"|2x2x1|uint8").hexdigest()
    )


def test_profiling_large_images_avoids_overflow_and_detects_trailing_nan(spark):
    striped_image = np.tile(np.array([0, 65535], np.uint16), (1024, 512))
    finite_image = np.full((1024, 1024), np.finfo(np.float32).max)
    nan_image = finite_image.copy()
    nan_image[-1, -1] = np.nan
    profiles = compute_profiles(spark, [striped_image, finite_image, nan_image])
    assert [
        (profile["readable"], profile["std_intensity"]) for profile in profiles
    ] == [(True, 32767.5), (True, 0), (False, None)]


def test_std_is_identical_after_transpose_offset_and_inversion(spark):
    base = picture(3) // 2
    assert (
        len(
            {
                profile["std_intensity"]
                for profile in compute_profiles(
                    spark, [base, base.T, base + 9, 255 - base]
                )
            }
        )
        == 1
    )
