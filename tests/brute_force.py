"""Single-machine reference implementations of computations that cannot be expressed in SQL."""

import io
import zipfile
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np


def distinct(rows: Iterable[dict], *key_columns: str) -> list[dict]:
    return list(
        {tuple(row[column] for column in key_columns): row for row in rows}.values()
    )


def is_standard(row: dict) -> bool:
    declared_format = (row["height"], row["width"], row["channels"], row["dtype"])
    return declared_format == (28, 28, 1, "uint8") and len(row["pixels"] or b"") == 784


def get_standard_images(rows: Iterable[dict]) -> list[dict]:
    return distinct(filter(is_standard, rows), "split", "split_index")


def get_labeled_examples(rows: Iterable[dict], split: str) -> list[dict]:
    return [
        row
        for row in get_standard_images(rows)
        if row["split"] == split and row["label"] in (0, 1)
    ]


def exclude_train_overlap(
    rows: Iterable[dict], train_rows: Iterable[dict], column: str = "pixels"
) -> list[dict]:
    train_values = {row[column] for row in train_rows} - {None}
    return [row for row in rows if row[column] not in train_values]


def pixels(rows: Sequence[dict]) -> np.ndarray:
    return (
        np.frombuffer(b"".join(row["pixels"] for row in rows), np.uint8).reshape(
            -1, 784
        )
        / 255
    )


def statistics(rows: Sequence[dict]) -> np.ndarray:
    values = pixels(rows) * 255
    return np.column_stack(
        [
            stat_fn(values, axis=1)
            for stat_fn in (np.mean, np.std, np.min, np.max, np.median)
        ]
    )


def labels(rows: Sequence[dict]) -> np.ndarray:
    return np.array([row["label"] for row in rows])


def auc(y_true: np.ndarray, y_score: np.ndarray) -> float | None:
    margins = np.subtract.outer(y_score[y_true == 1], y_score[y_true == 0])
    return (np.sign(margins).mean() + 1) / 2 if margins.size else None


def compute_roc_curve(
    y_true: np.ndarray, y_score: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the false- and true-positive rates, using each score and infinity as thresholds."""
    predicted = y_score >= np.append(y_score, np.inf)[:, None]
    return predicted[:, y_true == 0].mean(axis=1), predicted[:, y_true == 1].mean(
        axis=1
    )


def fit_scaler(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return features.mean(axis=0), np.where(
        np.ptp(features, axis=0) > 0, features.std(axis=0), 1
    )


@dataclass
class ReferenceLogisticRegression:
    """Logistic regression on standardised features, fitted to its exact optimum by Newton's method.

    Uses balanced class weights unless sample weights are given.
    """

    features: np.ndarray
    label: np.ndarray
    c: float
    weight: np.ndarray | None = None

    def __post_init__(self) -> None:
        self.mean, self.scale = fit_scaler(self.features)
        if self.weight is None:
            self.weight = len(self.label) / (2 * np.bincount(self.label)[self.label])
        design = self._design(self.features)
        penalty_mask = np.append(0, np.ones(len(self.mean)))
        self.solution = np.zeros(len(penalty_mask))
        for _ in range(100):
            probs = self.score(self.features)
            gradient = (
                self.c * design.T @ (self.weight * (probs - self.label))
                + penalty_mask * self.solution
            )
            hessian = self.c * (
                design.T * self.weight * probs * (1 - probs)
            ) @ design + np.diag(penalty_mask)
            self.solution -= np.linalg.solve(hessian, gradient)
            if np.abs(gradient).max() < 1e-9:
                return
        raise AssertionError("Newton's method did not converge")

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self._design(features) * self.solution).sum(axis=1)))

    def objective(self, coefficients: np.ndarray) -> float:
        losses = np.logaddexp(
            0, (1 - 2 * self.label) * (self._design(self.features) @ coefficients)
        )
        return coefficients[1:] @ coefficients[1:] / 2 + self.c * self.weight @ losses

    def _design(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(features)), (features - self.mean) / self.scale]
        )


def predict_softmax_classes(
    x_train: np.ndarray, y_train: np.ndarray, x_test: np.ndarray, c: float
) -> np.ndarray:
    """Return the most likely class for each test row according to `compute_softmax_margins`."""
    return np.unique(y_train)[
        compute_softmax_margins(x_train, y_train, x_test, c).argmax(axis=1)
    ]


def compute_softmax_margins(
    x_train: np.ndarray, y_train: np.ndarray, x_test: np.ndarray, c: float
) -> np.ndarray:
    """Fit multinomial logistic regression using a fixed upper bound on the Hessian and return the test margins."""
    mean, scale = fit_scaler(x_train)
    design, test_design = (
        np.column_stack([np.ones(len(x)), (x - mean) / scale])
        for x in (x_train, x_test)
    )
    classes = np.unique(y_train)
    penalty_mask = np.append(0, np.ones(len(mean)))
    inverse_hessian_bound = np.linalg.inv(
        c / 2 * design.T @ design + np.diag(penalty_mask)
    )
    coefficients = np.zeros((len(penalty_mask), len(classes)))
    for _ in range(1500):
        exp_margins = np.exp(design @ coefficients)
        residual = exp_margins / exp_margins.sum(axis=1, keepdims=True) - (
            y_train[:, None] == classes
        )
        coefficients -= inverse_hessian_bound @ (
            c * design.T @ residual + penalty_mask[:, None] * coefficients
        )
    return test_design @ coefficients


def find_connected_components(edges: Iterable[Sequence]) -> list[set]:
    """Return the connected components as sets of nodes. An edge may connect more than two nodes."""
    components: list[set] = []
    for edge in edges:
        overlapping = [nodes for nodes in components if not nodes.isdisjoint(edge)]
        components = [nodes for nodes in components if nodes.isdisjoint(edge)] + [
            set(edge).union(*overlapping)
        ]
    return components


def load_archive(content: bytes) -> dict[str, tuple[np.ndarray, np.ndarray]] | None:
    """Load each split's images and labels with NumPy, or return None if the archive is unreadable or invalid."""
    try:
        with np.load(io.BytesIO(content), allow_pickle=False) as archive:
            arrays = dict(archive)
        splits = [
            key.removesuffix("_images") for key in arrays if key.endswith("_images")
        ]
        split_arrays = {
            split: (arrays.pop(f"{split}_images"), arrays.pop(f"{split}_labels"))
            for split in splits
        }
    except (ValueError, KeyError, EOFError, zipfile.BadZipFile):
        return None
    has_valid_shapes = all(
        x.ndim in (3, 4) and x.size and len(x) == len(y) == y.size
        for x, y in split_arrays.values()
    )
    return split_arrays if split_arrays and has_valid_shapes and not arrays else None


def read_archive_images(archives: Iterable[dict]) -> list[dict]:
    rows, next_index = [], Counter()
    for archive in sorted(archives, key=lambda row: row["source_file"].encode()):
        for split, (images, split_labels) in (
            load_archive(archive["content"]) or {}
        ).items():
            for image, label in zip(images, split_labels.ravel(), strict=True):
                height, width, channels = (*image.shape, 1)[:3]
                rows.append(
                    {
                        "dataset": archive["dataset"],
                        "source_file": archive["source_file"],
                        "split": split,
                        "split_index": next_index[archive["dataset"], split],
                        "label": int(label),
                        "height": height,
                        "width": width,
                        "channels": channels,
                        "dtype": image.dtype.name,
                        "pixels": image.astype(image.dtype.name).tobytes(),
                    }
                )
                next_index[archive["dataset"], split] += 1
    return rows
