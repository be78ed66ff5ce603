"""Tests for leakage groups (images linked by pixels or patient) and the splits derived from them."""

import math
from collections import Counter

from imagelens.operators import leakage
from imagelens.queries import duplicates
from tests import brute_force
from tests.support import make_df, read_rows


def find_linked_groups(data_dir: str) -> list[list[dict]]:
    images = {
        f"{row['split']}_{row['split_index']:05d}": row
        for row in read_rows(data_dir, "images")
    }
    links = (
        {image_id, row["pixels"], row["patient_id"]} - {None}
        for image_id, row in images.items()
    )
    return [
        [
            {"image_id": image_id, **images[image_id]}
            for image_id in sorted(component & images.keys(), key=str.encode)
        ]
        for component in brute_force.find_connected_components(links)
    ]


def expected_groups(data_dir: str) -> list[tuple]:
    return sorted(
        (
            row["image_id"],
            row["split"],
            group[0]["image_id"],
            len(group),
            len({member["split"] for member in group}),
        )
        for group in find_linked_groups(data_dir)
        for row in group
    )


def test_leakage_groups_match_brute_force_on_sample_data(spark, sample_dir):
    assert sorted(
        duplicates.leakage_groups(spark, sample_dir).collect()
    ) == expected_groups(sample_dir)


def test_leakage_groups_match_brute_force_with_hot_keys(any_spark, awkward_dir):
    assert sorted(
        duplicates.leakage_groups(any_spark, awkward_dir).collect()
    ) == expected_groups(awkward_dir)


def test_grouped_splits_preserve_groups_and_are_independent_of_query_plan(
    spark, crowded_spark, awkward_dir
):
    assignments = {
        row.image_id: row
        for row in duplicates.patient_grouped_splits(spark, awkward_dir).collect()
    }
    assert set(
        duplicates.patient_grouped_splits(crowded_spark, awkward_dir).collect()
    ) == set(assignments.values())
    held_out_sites = {
        row["hospital_id"]
        for row in read_rows(awkward_dir, "hospitals")
        if row["held_out"]
    }
    for group in find_linked_groups(awkward_dir):
        ((group_id, held_out, new_split),) = {
            assignments.pop(row["image_id"])[2:] for row in group
        }
        assert group_id == group[0]["image_id"]
        assert (
            held_out
            == (new_split == "external")
            == any(row["hospital_id"] in held_out_sites for row in group)
        )
    assert not assignments


def test_grouped_splits_match_target_proportions(spark):
    n_groups = 50_000
    columns = [
        "concat('train_', id) AS image_id",
        "'train' AS split",
        "id AS hospital_id",
        "id AS patient_id",
        "string(id) AS pixel_sha1",
    ]
    assignments_df = leakage.patient_grouped_splits(
        spark.range(n_groups).selectExpr(*columns), make_df(spark, "hospitals", [])
    )
    split_sizes = Counter(dict(assignments_df.groupBy("new_split").count().collect()))
    for split, fraction in leakage.SPLIT_SHARES.items():
        assert abs(split_sizes[split] - n_groups * fraction) < 4 * math.sqrt(
            n_groups * fraction * (1 - fraction)
        )
