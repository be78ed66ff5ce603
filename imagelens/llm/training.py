"""Shared utilities for the text classifiers: the held-out split and size-limited stratified sampling."""

from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    crc32,
    create_map,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from imagelens.llm.text import iter_decoded_texts
from imagelens.plans.lineage import materialize

_HASH_RANGE = 1 << 53


class Sample(NamedTuple):
    """A sample of full texts and their classes, encoded as indices into `labels`.

    `weights` holds each class's inverse sampling rate: the number of labelled rows one sampled text represents.
    """

    texts: list[str]
    classes: np.ndarray
    labels: list
    weights: np.ndarray


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Flag the 25% of documents held out for evaluation: those where the CRC-32 of the id string is 2 modulo 4."""
    return (crc32(concat(doc_id).cast("binary")) % 4).eqNullSafe(2)


def deterministic_uniform(key: Column | str, seed: int) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on the key and seed."""
    return pmod(xxhash64(key, lit(seed)), lit(_HASH_RANGE)) / _HASH_RANGE


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> Sample:
    """Draw a deterministic sample of `docs` (doc_id, text), stratified by `labels` (doc_id, label).

    The sample is limited to `max_rows` texts and `max_bytes` in total. Both budgets are split evenly across labels
    so that rare labels are represented. Rows with a null id, label or text are excluded, and duplicate rows count
    once. Only the sampled texts are shuffled or collected.
    """
    labels = labels.select("doc_id", "label").dropna()
    label_counts = dict(labels.groupBy("label").count().collect())
    if not label_counts:
        return Sample([], np.zeros(0, int), [], np.zeros(0))
    rates = {
        label: max_rows / len(label_counts) / count
        for label, count in label_counts.items()
    }
    sampled_df = (
        labels.withColumn("draw", deterministic_uniform("doc_id", seed))
        .filter(col("draw") < _lookup_by_label(rates))
        .distinct()
    )
    sampled_df = sampled_df.orderBy(
        col("draw") / _lookup_by_label(rates), "label"
    ).limit(max_rows)
    texts_df = (
        docs.select("doc_id", "text").dropna().join(broadcast(sampled_df), "doc_id")
    )
    texts_df = materialize(
        texts_df.groupBy("label", "draw").agg(F.min("text").alias("text"))
    )

    max_bytes_per_label = max_bytes // len(label_counts)
    texts_df = texts_df.filter(octet_length("text") <= max_bytes_per_label)
    bytes_used = Counter()
    thresholds = {label: min(rate, 1.0) for label, rate in rates.items()}
    for label, draw, n_bytes in sorted(
        texts_df.select("label", "draw", octet_length("text")).collect()
    ):
        bytes_used[label] += n_bytes
        if bytes_used[label] > max_bytes_per_label:
            thresholds[label] = min(thresholds[label], draw)
    table = texts_df.filter(col("draw") < _lookup_by_label(thresholds)).toArrow()
    table = table.sort_by([("draw", "ascending"), ("label", "ascending")])
    class_labels = sorted(set(table["label"].to_pylist()))
    classes = np.array(
        [class_labels.index(label) for label in table["label"].to_pylist()], int
    )
    return Sample(
        list(iter_decoded_texts(table["text"])),
        classes,
        class_labels,
        np.array([1 / thresholds[label] for label in class_labels]),
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _lookup_by_label(mapping: dict) -> Column:
    return create_map(*(lit(x) for item in mapping.items() for x in item))[col("label")]
