"""Values that define the behaviour of the traffic reports."""

# Device classes a report keeps by default, after trimming and lower-casing.
ALLOWED_DEVICES = ("desktop", "mobile", "tablet", "smart tv")

# Phrase that defines the default page cohort (matched in lower-cased titles).
DEFAULT_COHORT_PHRASE = "rural development"

# Metric columns of the canonical traffic table, in role order.
METRIC_COLUMNS = (
    "active_users",
    "sessions",
    "event_count",
    "views_per_session",
    "average_session_duration",
    "bounce_rate",
    "exits",
    "returning_users",
)

# How many usable metrics segmentation selects by default.
DEFAULT_SEGMENT_METRICS = 6

# Top-N size of the ranking reports and the preview size.
DEFAULT_TOP_N = 15
PREVIEW_ROWS = 500

# k-means defaults: segments, random starts and seed.
DEFAULT_SEGMENTS = 4
MAX_SEGMENTS = 8
KMEANS_STARTS = 20
KMEANS_SEED = 42

# Text values that CSV and workbook readers treat as missing (pandas defaults).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Columns added on load that say where a row came from.
PROVENANCE_COLUMNS = ("source_file", "source_sheet")
