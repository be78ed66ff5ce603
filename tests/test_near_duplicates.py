"""Tests that near-duplicate groups match a brute-force correlation of all window pairs."""

import numpy as np
import pytest

from imagelens.functions.windows import WindowSketcher, max_sketch_distance
from imagelens.operators import near_duplicates
from imagelens.operators.near_duplicates import (
    near_duplicate_images,
    union_images_and_exports,
    screen_exports,
)
from imagelens.queries import duplicates
from imagelens.spec import BYTES_PER_VALUE
from tests import brute_force
from tests.support import make_df, make_image_row, picture, pixel_columns, read_rows


def extract_windows(row: dict) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the central window and all windows, standardised, or None if the image is too small or unreadable."""
    shape = [row[axis] or 0 for axis in ("height", "width", "channels")]
    n_bytes = shape[0] * shape[1] * shape[2] * BYTES_PER_VALUE.get(row["dtype"], 0)
    if min(shape[:2]) < 24 or n_bytes <= 0 or len(row["pixels"] or b"") != n_bytes:
        return None
    pixels = np.frombuffer(row["pixels"], row["dtype"]).reshape(shape).astype(float)
    if not np.isfinite(pixels).all():
        return None
    pixels = pixels.mean(axis=2)
    for _ in range(2):
        side = len(pixels)
        pixels = (
            pixels.repeat(28, axis=0).reshape(28, side, -1).mean(axis=1)
            if side > 28
            else pixels
        ).T
    grid = np.lib.stride_tricks.sliding_window_view(pixels, (24, 24)).reshape(
        len(pixels) - 23, -1, 576
    )
    grid = (grid - grid.mean(axis=2, keepdims=True)) / np.maximum(
        24 * grid.std(axis=2, keepdims=True), 1e-3
    )
    return grid[(len(pixels) - 24) // 2, (pixels.shape[1] - 24) // 2], grid.reshape(
        -1, 576
    )


def expected_groups(images: list[dict], exports: list[dict]) -> list[tuple]:
    rows = {f"{row['split']}_{row['split_index']:05d}": row for row in images}
    rows |= {f"export:{row['export_id']}": row for row in exports}
    windows_by_id = {
        image_id: windows
        for image_id, row in rows.items()
        if (windows := extract_windows(row))
    }
    image_ids = list(windows_by_id)
    centres = np.array([centre for centre, _ in windows_by_id.values()])
    contents = {
        image_id: tuple(rows[image_id][key] for key in pixel_columns(picture(0)))
        for image_id in image_ids
    }
    canonical_ids = {content: image_id for image_id, content in contents.items()}
    edges = [(image_id, canonical_ids[contents[image_id]]) for image_id in image_ids]
    for image_id, (_, all_windows) in windows_by_id.items():
        edges += [
            (image_id, image_ids[index])
            for index in np.flatnonzero((centres @ all_windows.T).max(axis=1) >= 0.998)
        ]
    return sorted(
        (
            image_id,
            rows[image_id]["split"],
            rows[image_id]["label"],
            min(group),
            len(group),
            len({rows[member]["split"] for member in group}),
        )
        for group in brute_force.find_connected_components(edges)
        if len({contents[image_id] for image_id in group}) > 1
        for image_id in group
    )


def test_near_duplicates_match_brute_force_on_sample_data(spark, sample_dir):
    expected = expected_groups(
        read_rows(sample_dir, "images"), read_rows(sample_dir, "exported_images")
    )
    assert (
        sorted(duplicates.near_duplicate_images(spark, sample_dir).collect())
        == expected
    )
    assert any(row[-1] > 1 for row in expected)


@pytest.mark.parametrize(
    ("session", "tile_rows"), [("spark", 256), ("crowded_spark", 8)]
)
def test_groups_image_variants_transitive_matches_and_dense_clusters(
    request, session, tile_rows
):
    rng = np.random.default_rng(0)

    def add_noise(pixels: np.ndarray, stddev: float) -> np.ndarray:
        return (pixels + rng.normal(0, stddev, pixels.shape)).astype(np.float32)

    chain = [add_noise(picture(5), 2)]
    for _ in range(5):
        chain.append(add_noise(chain[-1], 2))
    variants = [
        picture(0).astype(np.uint16) * 200 + 9,
        np.roll(picture(1), (2, -1), (0, 1)),
        picture(2)[1:25, 3:28],
        np.stack([picture(3).repeat(3, axis=0).repeat(2, axis=1)] * 3, axis=2),
        picture(4)[:23],
        np.roll(picture(4), 3, 0),
        picture(6),
        *chain,
        *(add_noise(picture(7), 0.5) for _ in range(60)),
        *(add_noise(picture(7), 4) for _ in range(20)),
        *(
            np.full((side, side), intensity, np.uint8)
            for side, intensity in ((28, 0), (28, 7), (45, 7), (45, 9))
        ),
    ]
    images = [
        make_image_row("train", index, index % 2, picture(index)) for index in range(9)
    ]
    exports = [
        {"export_id": key, "split": "test", "label": None, **pixel_columns(v)}
        for key, v in enumerate(variants)
    ]
    exports += [exports[0], {**exports[0], "export_id": -1, "pixels": None}]
    spark = request.getfixturevalue(session)
    combined_df = union_images_and_exports(
        make_df(spark, "images", images * 2), make_df(spark, "exported_images", exports)
    )
    actual = sorted(near_duplicate_images(combined_df, tile_rows=tile_rows).collect())
    assert actual == expected_groups(images, exports)
    assert sorted({(row.group_id, row.group_size) for row in actual}) == [
        ("export:0", 2),
        ("export:1", 2),
        ("export:10", 7),
        ("export:13", 61),
        ("export:2", 2),
        ("export:3", 2),
    ]


def make_export_rows(images: list[np.ndarray]) -> list[dict]:
    return [
        {"export_id": key, "split": "test", "label": None, **pixel_columns(image)}
        for key, image in enumerate(images)
    ]


def test_join_input_is_bounded_for_unrelated_images_and_dense_cluster(
    spark, monkeypatch
):
    join_row_counts = []
    original_lookup = near_duplicates.lookup

    def lookup_spy(df, *args, **kwargs):
        join_row_counts.append(df.count())
        return original_lookup(df, *args, **kwargs)

    monkeypatch.setattr(near_duplicates, "lookup", lookup_spy)
    dense_cluster = (
        picture(0) + np.random.default_rng(0).normal(0, 0.5, (700, 28, 28))
    ).astype(np.float32)
    exports = make_export_rows([*dense_cluster, *map(picture, range(1, 1301))])
    combined_df = union_images_and_exports(
        make_df(spark, "images", []), make_df(spark, "exported_images", exports)
    )
    actual = near_duplicate_images(combined_df).select("image_id", "group_id").collect()
    assert sorted(actual) == sorted((f"export:{key}", "export:0") for key in range(700))
    assert max(join_row_counts) <= 3 * len(exports)


@pytest.mark.parametrize("cell_windows", [20, 3000])
def test_finds_near_threshold_matches_across_cells_and_in_oversized_cells(
    spark, cell_windows
):
    rng = np.random.default_rng(0)
    noise_basis = rng.normal(0, 1, (28, 28, 32))
    originals = [picture(0) + noise_basis @ rng.normal(0, 2, 32) for _ in range(200)]
    copies = [
        np.roll(
            image + noise_basis @ rng.normal(0, 0.38, 32),
            rng.integers(-2, 3, 2),
            (0, 1),
        )
        for image in originals
    ]
    dense_cluster = picture(1) + rng.normal(0, 0.5, (50, 28, 28))
    exports = make_export_rows(
        [image.astype(np.float32) for image in (*originals, *copies, *dense_cluster)]
    )
    combined_df = union_images_and_exports(
        make_df(spark, "images", []), make_df(spark, "exported_images", exports)
    )
    expected = expected_groups([], exports)
    assert (
        sorted(near_duplicate_images(combined_df, cell_windows=cell_windows).collect())
        == expected
    )
    assert 150 < len(expected) < 400


@pytest.mark.parametrize(
    ("gain", "level"), [(1, 0), (1e30, 0), (1e-40, 0), (1e-3, 1e6)]
)
def test_sketch_is_invariant_to_cropping_and_intensity_rescaling(gain, level):
    sketcher = WindowSketcher([picture(seed).astype(float) for seed in range(50)])
    image = picture(3).astype(float)
    image_indices, is_central, sketches = sketcher.sketches(
        [image, np.ones((28, 26)), image[1:, 2:27] * gain + level]
    )
    assert np.bincount(image_indices).tolist() == [25, 0, 8]
    original, cropped = sketches[is_central].astype(float)
    assert np.linalg.norm(original - cropped) <= max_sketch_distance(1)
    assert np.linalg.norm(original - sketches[0]) > max_sketch_distance(0.998)


def test_screening_admits_only_first_export_of_new_image(spark):
    images = [
        make_image_row("train", 0, 0, picture(0)),
        make_image_row("train", 1, 1, picture(1)),
        make_image_row("test", 0, 1, picture(1)),
    ]
    cases = {
        1: ("test", 0, np.roll(picture(0), 1, 0), "leak", "train_00000", True),
        2: ("train", 1, picture(0), "known", "train_00000", True),
        3: ("train", 1, picture(1), "leak", "test_00000", False),
        9: ("val", None, picture(2), "admit", None, False),
        10: ("test", 0, picture(2).astype(np.uint16) * 99, "repeat", "export:9", False),
        11: ("val", 0, picture(3)[:5], "admit", None, False),
        12: ("val", 7, picture(3)[:5], "repeat", "export:11", False),
        13: (
            "val",
            0,
            np.full((28, 28), np.nan, np.float32),
            "unreadable",
            None,
            False,
        ),
    }
    exports = [
        {"export_id": key, "split": c[0], "label": c[1], **pixel_columns(c[2])}
        for key, c in cases.items()
    ]
    combined_df = union_images_and_exports(
        make_df(spark, "images", images), make_df(spark, "exported_images", exports * 2)
    )
    assert sorted(screen_exports(combined_df).collect()) == [
        (key, *case[:2], *case[3:]) for key, case in cases.items()
    ]


@pytest.mark.parametrize(
    "query", [duplicates.near_duplicate_images, duplicates.export_screening]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
