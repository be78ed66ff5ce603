"""Small input tables of edge cases, skewed towards one image, one patient and one hospital.

All names, addresses and corrupt values are synthetic test data.
"""

import datetime
import hashlib
import math
import random

import numpy as np

from tests.support import (
    MONDAY,
    make_arrival_row,
    make_image_row,
    make_npz,
    picture,
    pixel_columns,
    make_split_arrays,
)

_BLACK_IMAGE = np.zeros((28, 28), np.uint8)


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    images = _images(rng)
    arrivals = _make_arrivals(rng, images)
    return {
        "images": _add_duplicates(rng, images),
        "arrivals": _add_duplicates(rng, arrivals),
        "image_ledger": _make_ledger(rng, images, arrivals),
        "scores": _add_duplicates(rng, _make_scores(rng, images)),
        "review_requests": _make_requests(rng, images),
        "patients": [
            {
                "patient_id": n,
                "birth_year": rng.choice([None, 2031, 2025, 2016, 2015, 1950]),
            }
            for n in range(90)
        ],
        "hospitals": [
            {"hospital_id": n, "hospital_name": f"Site, {n}", "held_out": n in (3, 10)}
            for n in (1, 2, 3, 9, 10)
        ],
        "devices": [
            {"device_id": n, "hospital_id": 1, "scanner_model": model}
            for n, model in enumerate(["A", "a", "A", None, "", "unknown"])
        ],
        **_make_archive_tables(),
    }


def content_hash(row: dict) -> str:
    metadata = f"|{row['height']}x{row['width']}x{row['channels']}|{row['dtype']}"
    return hashlib.sha256((row["pixels"] or b"") + metadata.encode()).hexdigest()


def _make_edge_case_pixels() -> list[dict]:
    base = picture(1)
    bordered = np.pad(base[1:-1, 1:-1], 1)
    nearly_bordered = np.pad(base[1:-1, 1:-1], 1)
    nearly_bordered[13, 27] = 1
    thresholded = (base > 120).astype(np.uint8) * 255
    arrays = [
        bordered,
        nearly_bordered,
        thresholded,
        thresholded[::-1],
        base // 16,
        255 - base // 16,
        _BLACK_IMAGE + 255,
        _BLACK_IMAGE.reshape(14, 56),
        np.stack([base] * 3, axis=-1),
        base[:27, :27],
        base[:1, :1],
        base.astype(np.uint16) * 257,
        np.tile(np.array([0, 65535], np.uint16), (224, 112)),
        np.array([[-32768, 32767, 0]], np.int16),
        np.array([[-0.0, -2.75, 0.5, 300.25]], np.float32),
        np.full((2, 2), 0.5, np.float32),
        np.array([[1, math.nan]], np.float32),
        np.array([[-math.inf, 1]], np.float32),
        base.astype(np.int64),
    ]
    corruptions = [
        {"pixels": b""},
        {"pixels": base.tobytes()[:-1]},
        {"dtype": "UINT8"},
        {"dtype": "uint8 "},
        {"width": 0},
    ]
    corruptions += [
        {"height": -28, "width": -28},
        dict.fromkeys(("height", "width", "channels"), 2**31 - 1),
    ]
    return [
        *map(pixel_columns, arrays),
        *({**pixel_columns(base), **corruption} for corruption in corruptions),
    ]


def _images(rng: random.Random) -> list[dict]:
    splits = (
        ["train"] * 8 + ["val"] * 4 + ["test"] * 4 + ["all", "Train", "ext_pilot", "é"]
    )
    edge_cases = _make_edge_case_pixels() * 2
    rows = []
    for i, split_index in enumerate(
        rng.sample([*range(296), 99_999, 100_000, 100_001, 10**12], 300)
    ):
        label = rng.choice([0] * 8 + [1] * 12 + [None, 7, -1])
        (pixels,) = rng.choices(
            [picture(7), _BLACK_IMAGE, picture(rng.randrange(400), label)], [33, 7, 60]
        )
        columns = {
            "source_file": rng.choice(["a.npz", "b, c.npz"]),
            "hospital_id": rng.choice([1, 1, 1, 2, 2, 3, 4, None]),
            "device_id": rng.choice([0, 0, 1, 2, 3, 4, 5, 77, None]),
            "patient_id": rng.choice(
                [0, None, rng.randrange(400), rng.randrange(400), rng.randrange(400)]
            ),
            "study_date": rng.choice(
                [
                    None,
                    *(datetime.date(2025, month, 28) for month in (1, 2, 4)),
                    datetime.date(2024, 12, 31),
                ]
            ),
            "view_position": rng.choice(
                ["AP", " ap ", "PA", "pa\t", "", " ", "é", "É", None]
            ),
            **(edge_cases[i] if i < len(edge_cases) else {}),
        }
        rows.append(
            make_image_row(rng.choice(splits), split_index, label, pixels, **columns)
        )
    return rows


def _make_arrivals(rng: random.Random, images: list[dict]) -> list[dict]:
    edge_cases = [
        *_make_edge_case_pixels(),
        {"pixels": None},
        {"height": None},
        {"channels": None},
        {"dtype": None},
    ]
    edge_cases = [*edge_cases, dict.fromkeys(pixel_columns(_BLACK_IMAGE))] * 2
    rows = []
    for i, arrival_id in enumerate(rng.sample(range(1000), 200)):
        arrived_at = MONDAY + datetime.timedelta(
            days=rng.choice([0, 6, 7, 30]), seconds=rng.choice([0, 0, 86_399])
        )
        delay = datetime.timedelta(
            days=rng.choice([0, 0, 1, 83]), microseconds=rng.choice([0, 0, 1, -1])
        )
        existing_image = {
            column: value
            for column, value in rng.choice(images).items()
            if column in pixel_columns(_BLACK_IMAGE)
        }
        columns = {
            "batch_id": rng.randrange(30),
            "source_uri": rng.choice(
                [
                    f"pacs://site.invalid/{rng.randrange(12)}",
                    f'pacs://site.invalid/é, "{i}"',
                ]
            ),
            "hospital_id": rng.choice([1, 1, 2, 8]),
            "device_id": rng.choice([0, None]),
            "patient_id": rng.choice([0, None, rng.randrange(50)]),
            "study_time": rng.choice([None, *[arrived_at - delay] * 9]),
            "arrived_at": arrived_at,
            "split": rng.choice(["train", "train", "test", None]),
            "label": rng.choice([0] * 8 + [1] * 8 + [None, 2]),
            **(
                edge_cases[i]
                if i < len(edge_cases)
                else rng.choice([{}, existing_image])
            ),
        }
        rows.append(
            make_arrival_row(arrival_id, picture(1000 + rng.randrange(80)), **columns)
        )
    return rows


def _make_ledger(
    rng: random.Random, images: list[dict], arrivals: list[dict]
) -> list[dict]:
    uris = sorted({row["source_uri"] for row in arrivals})
    keys = sorted({*map(content_hash, images + arrivals), *uris, "never delivered"})
    entries = []
    for key in rng.sample(keys, len(keys) // 2):
        status = (
            "failed"
            if key in uris and rng.random() < 0.9
            else rng.choice(["ok", "ok", "failed"])
        )
        entries.append(
            {
                "ledger_key": key,
                "source_uris": rng.choice(
                    [
                        [],
                        [key],
                        ["z", "a", "z"],
                        ["z", "a"],
                        [key],
                        [rng.choice(uris), "old"],
                    ]
                ),
                "status": status,
                "last_error": rng.choice([None, "cut\nshort"]),
                "attempts": rng.randrange(5),
                "code_version": (
                    rng.choice([None, 1, 2, 3, 4]) if status == "ok" else None
                ),
                "first_seen": MONDAY + datetime.timedelta(days=rng.choice([-50, 3])),
                "last_seen": MONDAY + datetime.timedelta(days=rng.choice([4, 90])),
            }
        )
    return entries


def _make_scores(rng: random.Random, images: list[dict]) -> list[dict]:
    classifiers = {
        "fine": lambda label: rng.betavariate(2 + (label == 1), 2),
        "coarse": lambda label: rng.choice([-0.0, 0.0, 0.25, 0.75, float(label == 1)]),
        "stuck": lambda label: 0.5,
        "reversed": lambda label: 0.9 - 0.5 * (label == 1) - rng.random() / 4,
        "perfect": lambda label: 0.5 * (label == 1) + rng.random() / 4,
        "patchy": lambda label: rng.choice(
            [None, math.nan, math.inf, -math.inf, rng.random(), rng.random()]
        ),
        "one class": lambda label: rng.choice([0.25, 0.75]) if label == 1 else None,
    }
    rows_to_score = [
        *images,
        *(
            {"split": split, "split_index": 777, "label": 0}
            for split in ("val", "test")
        ),
    ]
    return [
        {
            "model_name": name,
            "split": row["split"],
            "split_index": row["split_index"],
            "label": row["label"],
            "score": score_fn(row["label"]),
        }
        for name, score_fn in classifiers.items()
        for row in rows_to_score
    ]


def _make_requests(rng: random.Random, images: list[dict]) -> list[dict]:
    edge_case_ids = [
        "",
        "_",
        "_5",
        "5",
        "train_",
        "train_1\n",
        " train_1",
        "train_+1",
        "train_١",
        "train_" + "1" * 19,
        "a\nb_3",
    ]
    requests = [
        {"image_id": image_id, "split": "train", "split_index": 1}
        for image_id in edge_case_ids
    ]
    requests += [
        {},
        {"split": "train"},
        {"split_index": 3},
        {"split": "train", "split_index": -1},
    ]
    for row in rng.sample(images, 80) + [images[0]] * 20:
        split = row["split"]
        split_index = row["split_index"]
        key_variants = [
            {"image_id": f"{split}_{split_index}"},
            {"image_id": f"{split}_{split_index:018d}"},
            {"split": split, "split_index": split_index},
        ]
        requests.append(rng.choice(key_variants))
    return [
        {"request_id": request_id, **request}
        for request_id, request in enumerate(requests)
    ]


def _make_archive_tables() -> dict[str, list[dict]]:
    contents = {
        "sound.npz": make_npz(**make_split_arrays(train=4)),
        "empty.npz": b"",
        "page.npz": b"<html>",
        "unlisted.npz": b"?",
    }
    checksums = [
        ("sound.npz", hashlib.md5(contents["sound.npz"]).hexdigest().upper()),
        ("sound.npz", "0" * 32),
        *[("empty.npz", hashlib.md5(b"").hexdigest())] * 2,
        ("page.npz", "0" * 32),
        ("unlisted.npz", None),
        ("lost.npz", "1" * 32),
        ("SOUND.npz", "2" * 32),
        ("void.npz", None),
    ]
    split_sizes = [
        ("a.npz", "core", "train", 60),
        ("b, c.npz", "core", "train", 60),
        ("a.npz", "core", "spare", 0),
        ("sound.npz", "oak", "train", 4),
    ]
    return {
        "archive_files": [
            {"source_file": name, "dataset": "oak", "content": content}
            for name, content in contents.items()
        ],
        "checksums": [
            {"source_file": name, "expected_md5": digest} for name, digest in checksums
        ],
        "split_sizes": [
            dict(
                zip(
                    ("source_file", "dataset", "split", "expected_images"),
                    row,
                    strict=True,
                )
            )
            for row in split_sizes
        ],
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    with_duplicates = (
        rows + rng.sample(rows, len(rows) // 10) + [rows[-1]] * (len(rows) // 2)
    )
    return rng.sample(with_duplicates, len(with_duplicates))
