"""Table schemas and column groups shared by the jobs."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One ranked entry in a daily chart.
CHART_DATA_SCHEMA = StructType(
    [
        StructField("title", StringType()),
        StructField("chart_rank", LongType()),
        StructField("chart_date", DateType()),
        StructField("artist", StringType()),
        StructField("track_id", LongType()),
        StructField("region", StringType()),
        StructField("chart", StringType()),
        StructField("is_explicit", BooleanType()),
        StructField("streams", LongType()),
    ]
)

# The CSV loader's output schema: the same columns, with dates left as strings.
CHART_CSV_SCHEMA = StructType(
    [
        StructField(field.name, StringType()) if field.name == "chart_date" else field
        for field in CHART_DATA_SCHEMA
    ]
)

CHART_ENTRIES_SCHEMA = StructType(
    [StructField("entry_id", LongType()), *CHART_DATA_SCHEMA]
)

CHART_UPDATES_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("sent_at", TimestampType()),
        *CHART_DATA_SCHEMA,
    ]
)

# CSV files archived as a table, one row per raw record.
CSV_ARCHIVE_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("file_name", StringType()),
        StructField("raw_text", StringType()),
    ]
)

USER_SERIES_SCHEMA = StructType(
    [
        StructField("step", LongType()),
        StructField("alice", DoubleType()),
        StructField("bob", DoubleType()),
        StructField("charly", DoubleType()),
    ]
)

SERIES_POINTS_SCHEMA = StructType(
    [
        StructField("step", LongType()),
        StructField("user_name", StringType()),
        StructField("reading", DoubleType()),
    ]
)

DATA_COLUMNS = tuple(CHART_DATA_SCHEMA.names)
SONG_KEYS = ("title", "artist")
EDITION_KEYS = ("chart_date", "region", "chart")
SLOT_KEYS = (*EDITION_KEYS, "chart_rank")

TOP_CHART = "top"
VIRAL_CHART = "viral"

# An entry with more streams than this in one day is a hit.
HIT_STREAMS_THRESHOLD = 2_000_000

# The default title for lookups.
FEATURED_TITLE = "Starboy"
