"""Reading the raw incident feed with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.missing import null_missing, null_nan

# Raw feed columns, bound by name: source name, our name, type.
FEED_COLUMNS = [
    ("incident_id", "incident_id", T.LongType()),
    ("dates", "dates", T.StringType()),
    ("category", "category", T.StringType()),
    ("descript", "description", T.StringType()),
    ("day_of_week", "day_of_week", T.StringType()),
    ("pd_district", "district", T.StringType()),
    ("resolution", "resolution", T.StringType()),
    ("address", "address", T.StringType()),
    ("latitude_y", "latitude_y", T.DoubleType()),
    ("longitude_x", "longitude_x", T.DoubleType()),
    ("received_at", "received_at", T.TimestampNTZType()),
]

# Header names of the same columns in a CSV export of the feed. The id and
# arrival-time columns are optional in a CSV export.
CSV_HEADERS = {
    "incident_id": "IncidentId",
    "dates": "Dates",
    "category": "Category",
    "descript": "Descript",
    "day_of_week": "DayOfWeek",
    "pd_district": "PdDistrict",
    "resolution": "Resolution",
    "address": "Address",
    "latitude_y": "Latitude (Y)",
    "longitude_x": "Longitude (X)",
    "received_at": "ReceivedAt",
}
CSV_OPTIONAL = ["incident_id", "address", "received_at"]

FEED_SCHEMA = T.StructType([T.StructField(src, typ, True) for src, _, typ in FEED_COLUMNS])


def _require_columns(available: list[str], required: list[str], what: str) -> None:
    missing = [c for c in required if c not in available]
    if missing:
        raise ValueError(f"{what} lacks required columns {missing}")


def clean_feed(raw: DataFrame) -> DataFrame:
    """Bind feed columns by name, null missing tokens and NaN, rename.

    Works on any DataFrame holding the feed's source column names (extra
    columns are ignored); raises when one of them is missing.
    """
    _require_columns(raw.columns, [src for src, _, _ in FEED_COLUMNS], "incident feed")
    cols = []
    for src, dst, typ in FEED_COLUMNS:
        c = F.col(src).cast(typ)
        if isinstance(typ, T.StringType):
            c = null_missing(c)
        elif isinstance(typ, T.DoubleType):
            c = null_nan(c)
        cols.append(c.alias(dst))
    return raw.select(*cols)


def read_incidents(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet incident feed: fixed schema, bound by name, missing tokens nulled.

    The file's own schema is checked so that a missing column fails the read
    instead of silently becoming null; columns are then cast to the feed's
    types, and only the columns a query uses are read.
    """
    return clean_feed(spark.read.parquet(path))


def read_incidents_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV export of the feed with the same cleaning rules.

    Every field is read as text (no inference) and cast afterwards; doubled
    quotes inside quoted fields are honoured, so commas in descriptions stay.
    Without an ``IncidentId`` column the id is a 64-bit hash of the row's raw
    fields (identical rows share it); missing ``Address`` or ``ReceivedAt``
    columns read as null.
    """
    text = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .csv(path)
    )
    required = [h for src, h in CSV_HEADERS.items() if src not in CSV_OPTIONAL]
    _require_columns(text.columns, required, path)
    raw_fields = [F.col(f"`{h}`") for h in text.columns]
    cols = []
    for src, _, typ in FEED_COLUMNS:
        header = CSV_HEADERS[src]
        if header in text.columns:
            c = F.col(f"`{header}`")
            if not isinstance(typ, T.StringType):
                c = null_missing(c).try_cast(typ)
        elif src == "incident_id":
            c = F.xxhash64(*raw_fields)
        else:
            c = F.lit(None).cast(typ)
        cols.append(c.alias(src))
    return clean_feed(text.select(*cols))
