"""Column expressions for image ids, class names and split ordering."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, regexp_extract, struct, when

from imagelens.spec import CLASS_NAMES, UNKNOWN

# Matches <split>_<index>, with the index limited to 18 digits so it fits in a bigint.
_IMAGE_ID_PATTERN = r"(?s)\A(.*)_([0-9]{1,18})\z"


def image_id() -> Column:
    """Build an id from `split` and `split_index`, zero-padded to at least five digits, e.g. `val_00731`."""
    return expr(
        "concat(split, '_', lpad(string(split_index), greatest(5, length(string(split_index))), '0'))"
    )


def parse_image_id(column: str) -> Column:
    """Parse an image id into a (split, split_index) struct, or null if the id is malformed."""
    split = regexp_extract(column, _IMAGE_ID_PATTERN, 1)
    index = regexp_extract(column, _IMAGE_ID_PATTERN, 2).try_cast("bigint")
    return when(
        col(column).rlike(_IMAGE_ID_PATTERN),
        struct(split.alias("split"), index.alias("split_index")),
    )


def label_name() -> Column:
    """Map `label` to its class name."""
    cases = " ".join(
        f"WHEN {label} THEN '{name}'" for label, name in CLASS_NAMES.items()
    )
    return expr(f"CASE label {cases} ELSE '{UNKNOWN}' END")


def is_labelled() -> Column:
    """Check whether `label` is a known class. Never returns null."""
    return expr(f"coalesce(label IN {tuple(CLASS_NAMES)}, false)")


def ordinal_position(column: str, values: Sequence[str]) -> Column:
    """Return the one-based position of the column's value in `values`. Unlisted values sort last."""
    cases = " ".join(
        f"WHEN '{value}' THEN {position}" for position, value in enumerate(values, 1)
    )
    return expr(f"CASE `{column}` {cases} ELSE {len(values) + 1} END")
