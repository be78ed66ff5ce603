"""Data contract for the image collection and shared analysis constants."""

# Class names by label. Any other label, including null, is reported as UNKNOWN.
CLASS_NAMES = {0: "normal", 1: "pneumonia"}
UNKNOWN = "unknown"

# Splits used for modelling, in report order, and the label for a report's total row.
MODEL_SPLITS = ("train", "val", "test")
TOTAL = "all"

# Deduplication key: rows that match on these columns are repeated loads of the same image.
IMAGE_KEY = ("split", "split_index")

# Pixel dtypes supported for profiling, with their sizes in bytes.
BYTES_PER_VALUE = {"uint8": 1, "uint16": 2, "int16": 2, "float32": 4}

# The standard format is square 8-bit greyscale. Only standard images are used for comparison and modelling.
STANDARD_SIDE = 28
STANDARD_PIXELS = STANDARD_SIDE * STANDARD_SIDE
STANDARD_DTYPE = "uint8"
STANDARD_WHITE = 255

FORMAT_COLUMNS = ("height", "width", "channels", "dtype")

# Brightness is the mean of an image's pixel values; contrast is their population standard deviation.
BRIGHTNESS_AND_CONTRAST = ("mean_intensity", "std_intensity")

# Per-image pixel statistics, in stored column order.
STATISTIC_COLUMNS = (
    "mean_intensity",
    "std_intensity",
    "min_intensity",
    "max_intensity",
    "median_intensity",
    "frac_black",
    "frac_white",
)

# Version of the profiling code. Increment it when a statistic changes, then recompute the stale metadata.
CODE_VERSION = 3

# Maximum number of processing attempts for a failing file.
MAX_ATTEMPTS = 3
