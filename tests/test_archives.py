"""Tests for inspecting, decoding and landing archives. The corrupt files are synthetic."""

import hashlib
import io
import pickle
import warnings
import zipfile
from pathlib import Path

import numpy as np
import pytest

from imagelens.jobs import build, landing
from imagelens.plans.lineage import materialize
from imagelens.queries import archives as queries
from imagelens.sources import archives
from imagelens.sources.archive_folder import list_archives, write_archives
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    make_npz,
    read_rows,
    collect_rows,
    make_split_arrays,
)

VALID_ARRAYS = make_split_arrays(train=4)
IMAGES, LABELS = VALID_ARRAYS.values()


def make_zip(*members: tuple[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, data in members:
            archive.writestr(name, data)
    return buffer.getvalue()


def make_npy(values: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, values)
    return buffer.getvalue()


def flip_byte(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 0xFF]) + content[offset + 1 :]


def make_archives_df(spark, contents: dict[str, bytes], dataset: str = "oak"):
    return make_df(
        spark,
        "archive_files",
        [
            {"source_file": name, "dataset": dataset, "content": data}
            for name, data in contents.items()
        ],
    )


def make_checksums_df(spark, contents: dict[str, bytes]):
    return make_df(
        spark,
        "checksums",
        [
            {"source_file": name, "expected_md5": hashlib.md5(data).hexdigest()}
            for name, data in contents.items()
        ],
    )


def read_folder_files(folder: str) -> dict[str, bytes]:
    root = Path(folder.removeprefix("file:"))
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def test_invalid_archives_report_first_validation_error(spark):
    archives_by_problem = {
        None: [
            make_npz(**VALID_ARRAYS),
            make_npz(True, train_images=IMAGES[..., None], train_labels=LABELS.ravel()),
            make_npz(
                train_images=IMAGES.astype(">f8"), train_labels=LABELS.astype(np.int64)
            ),
        ],
        "not_intact": [
            b"",
            b"<html>503</html>",
            make_npy(IMAGES),
            make_npz(),
            make_npz(**VALID_ARRAYS)[:-30],
            flip_byte(make_npz(**VALID_ARRAYS), 900),
            flip_byte(make_npz(True, **VALID_ARRAYS), 900),
            make_zip(("notes.txt", b"hello")),
            make_zip(("train_images.npy", b"hello")),
            make_zip(("train_images.npy", make_npy(IMAGES)[:-1])),
            make_zip(
                ("train_images.npy", make_npy(IMAGES)),
                ("train_images.npy", make_npy(IMAGES)),
            ),
        ],
        "missing_labels": [
            make_npz(train_images=IMAGES),
            make_npz(train_images=IMAGES[0], Train_labels=LABELS),
        ],
        "stray_array": [
            make_npz(**VALID_ARRAYS, spacing=np.array("text")),
            make_npz(**VALID_ARRAYS, val_labels=LABELS),
            make_npz(images=IMAGES),
        ],
        "not_numeric": [
            make_npz(train_images=IMAGES[0], train_labels=LABELS.astype(dtype))
            for dtype in (object, bool, str, complex)
        ],
        "bad_rank": [
            make_npz(train_images=images, train_labels=LABELS[:1])
            for images in (IMAGES[0], IMAGES[:0], IMAGES[:, :0], np.uint8(1))
        ],
        "label_mismatch": [
            make_npz(train_images=IMAGES, train_labels=labels)
            for labels in (
                LABELS[:3],
                LABELS.T,
                np.hstack([LABELS] * 2),
                LABELS[:, :0],
                np.uint8(1),
            )
        ],
    }
    expected = {
        f"{problem}-{i}": problem
        for problem, contents in archives_by_problem.items()
        for i in range(len(contents))
    }
    contents = dict(
        zip(
            expected,
            (
                content
                for contents in archives_by_problem.values()
                for content in contents
            ),
            strict=True,
        )
    )
    actual = archives.discover_splits(
        archives.inspect_archives(make_archives_df(spark, contents))
    ).collect()
    assert {row.source_file: row.problem for row in actual} == expected
    for row in actual:
        assert (row.loadable, row.n_images) == (
            (True, 4) if row.problem is None else (False, None)
        )
        assert (row.splits is None) == (row.problem == "not_intact")
    assert {row.splits for row in actual} == {"train", "", None}


def test_manifest_describes_arrays_without_unpickling(spark, tmp_path):
    class MaliciousPayload:
        def __reduce__(self):
            return Path.touch, (tmp_path / "unpickled",)

    header = make_npy(np.array([None]))[:128]
    members = {
        "trap": header + pickle.dumps(MaliciousPayload()),
        "hole": make_npy(np.array([[1, np.inf]], ">f4")),
        "one": make_npy(np.float16(1)),
    }
    content = make_zip(*((f"{key}.npy", data) for key, data in members.items()))
    manifest = archives.build_archive_manifest(
        archives.inspect_archives(make_archives_df(spark, {"a": content, "b": b""}))
    )
    assert sorted(manifest.collect()) == [
        ("a", "oak", "hole", [1, 2], "float32", False),
        ("a", "oak", "one", [], "float16", True),
        ("a", "oak", "trap", [1], "object", None),
    ]
    assert not (tmp_path / "unpickled").exists()


@pytest.mark.parametrize("from_folder", [False, True])
def test_images_are_decoded_and_indexed_across_archives(
    any_spark, tmp_path, from_folder
):
    multichannel = np.arange(7 * 3 * 4 * 2).reshape(7, 3, 4, 2)
    contents = {
        "b.npz": make_npz(**make_split_arrays(1, train=5, val=2)),
        "B.npz": make_npz(True, **make_split_arrays(2, train=7, ext_pilot=1)),
        "é (1).npz": make_npz(
            train_images=np.asfortranarray(IMAGES), train_labels=LABELS.ravel() + 6
        ),
        "../up%20and:out": make_npz(
            train_images=np.asfortranarray(multichannel.astype(">i2")),
            train_labels=-np.ones(7),
        ),
        ".hidden": make_npz(**{"_images": IMAGES, "_labels": LABELS}),
        "_empty": b"",
        "é" * 3000: make_npz(**VALID_ARRAYS),
        "a.npz": make_npz(train_images=IMAGES),
    }
    archive_files = make_archives_df(any_spark, contents).union(
        make_archives_df(any_spark, {"c.npz": make_npz(**VALID_ARRAYS)}, "..")
    )
    expected = brute_force.read_archive_images(collect_rows(archive_files))
    if from_folder:
        archive_files = write_archives(
            archive_files, str(tmp_path / "files"), str(tmp_path / "staging")
        )
        assert len(read_folder_files(str(tmp_path / "files"))) == len(contents) + 1
        listed = set(list_archives(any_spark, str(tmp_path / "files")).collect())
        assert [row.source_file for row in set(archive_files.collect()) - listed] == [
            "é" * 3000
        ]
    inspected = materialize(archives.inspect_archives(archive_files))
    assert_same_rows(
        collect_rows(
            archives.read_images(archive_files, inspected, part_values=3 * 784)
        ),
        expected,
    )


def test_labels_not_representable_as_int_become_null(spark):
    archive_files = make_archives_df(
        spark,
        {
            "a": make_npz(
                train_images=IMAGES, train_labels=np.array([np.nan, 1e12, 1.0, -3.0])
            )
        },
    )
    images = archives.read_images(
        archive_files, archives.inspect_archives(archive_files)
    ).orderBy("split_index")
    assert [row.label for row in images.collect()] == [None, None, 1, -3]


def test_decoded_sample_archives_match_numpy(spark, sample_dir):
    archive_rows = read_rows(sample_dir, "archive_files")
    assert_same_rows(
        collect_rows(queries.read_images(spark, sample_dir)),
        brute_force.read_archive_images(archive_rows),
    )
    loadable = {
        row["source_file"]: brute_force.load_archive(row["content"]) is not None
        for row in archive_rows
    }
    assert (
        dict(
            queries.discover_splits(spark, sample_dir)
            .select("source_file", "loadable")
            .collect()
        )
        == loadable
    )


def test_unloadable_files_are_recorded_even_when_empty(spark, warehouse, tmp_path):
    (tmp_path / "in" / "oak").mkdir(parents=True)
    (tmp_path / "in" / "oak" / "empty.npz").touch()
    (tmp_path / "in" / "oak" / "sound.npz").write_bytes(make_npz(**VALID_ARRAYS))
    (tmp_path / "in" / "lone.npz").write_bytes(make_npz(train_images=IMAGES))
    build.inspect_and_record_rejections(
        list_archives(spark, str(tmp_path / "in")), warehouse
    )
    rejected = warehouse.table(build.REJECTED_TABLE).read().collect()
    assert sorted(rejected) == [
        ("lone", "lone.npz", "missing_labels"),
        ("oak", "empty.npz", "not_intact"),
    ]


def test_nested_folders_are_listed_recursively(spark, tmp_path):
    for name in ("lone.npz", "oak/a.npz", "oak/2024/05/b.npz", "elm.v2/c.npz"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).touch()
    assert sorted(list_archives(spark, str(tmp_path)).drop("path").collect()) == [
        ("elm.v2", "c.npz"),
        ("lone", "lone.npz"),
        ("oak", "2024/05/b.npz"),
        ("oak", "a.npz"),
    ]


def test_landing_folder_contains_exactly_the_verified_files(spark, warehouse):
    valid_files = {
        "kept.npz": b"one",
        "spoilt.npz": b"two",
        "lost.npz": b"three",
        "empty.npz": b"",
    }
    archive_files = make_archives_df(
        spark, {**valid_files, "wrong.npz": b"four", "unlisted.npz": b"five"}
    )
    checksums = make_checksums_df(
        spark, {**valid_files, "wrong.npz": b"other", "absent.npz": b"six"}
    )
    expected_files = {f"oak/{name}": content for name, content in valid_files.items()}
    first_result = landing.land_archives(archive_files, checksums, warehouse).collect()
    assert read_folder_files(landing.data_folder(warehouse)) == expected_files

    folder = Path(landing.data_folder(warehouse).removeprefix("file:")) / "oak"
    (folder / "spoilt.npz").write_bytes(b"tw")
    (folder / "lost.npz").rename(folder / "stray.npz")
    stat_before = (folder / "kept.npz").stat()
    assert set(
        landing.land_archives(archive_files, checksums, warehouse).collect()
    ) == set(first_result)
    assert read_folder_files(landing.data_folder(warehouse)) == expected_files
    assert (folder / "kept.npz").stat().st_mtime_ns == stat_before.st_mtime_ns
    assert sorted(
        read_folder_files(warehouse.archive_folder("set_aside")).values()
    ) == [b"three", b"tw"]
    assert read_folder_files(warehouse.archive_folder("staging")) == {}
