"""Police report documents: decoding files to text and extracting labelled fields.

Reports are labelled text ("Report Number: ...", "Coordinates: (lat, lon)",
"Detailed Description: ..."). Every step is a column expression evaluated
per row inside the JVM, so a folder of millions of reports is one narrow
map over its files with no shuffle. A file that cannot be decoded, or that
holds no label, yields a row with an ``error`` instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import empty_to_null, strip_ws
from blotter.functions.times import REPORT_FORMATS, day_name, parse_timestamp

# Regex flags for every pattern: "d" makes only "\n" end a line (so "." also
# matches "\r" on CRLF files) and "U" makes "\s" match Unicode whitespace.
_FLAGS = "(?dU)"

# Labels of the one-line fields and the output column each fills.
LINE_FIELDS = [
    ("report_number", "Report Number"),
    ("date_text", "Date & Time"),
    ("officer", "Reporting Officer"),
    ("address", "Incident Location"),
    ("district", "Police District"),
    ("resolution", "Resolution"),
]

# Labels that end the multi-line narrative when they start a line.
DESCRIPTION_END_LABELS = ["Police District", "Resolution", "Suspect Description"]

# Error texts recorded per report.
NOT_UTF8 = "content is not valid UTF-8"
NO_TEXT = "no text"
NO_LABELS = "no labelled field found"
BAD_COORDINATES = "coordinates are not numbers"

EXTRACTED_COLUMNS = [
    "path", "report_number", "date_text", "ts", "officer", "address", "latitude", "longitude",
    "description", "district", "resolution", "day_of_week", "error",
]


def _escape(label: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in label)


# A decimal number; casts alone would also take suffixes such as ``1f``.
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def _line_pattern(label: str) -> str:
    return f"{_FLAGS}{_escape(label)}:?\\s*(.+?)\\n"


def line_field(text: Column, label: str) -> Column:
    """First match of ``label``, optional ':', any whitespace, then the shortest text up to '\\n'.

    The value is stripped of surrounding whitespace (CR included); an empty
    value or no match gives null. Whitespace after the label may cross a
    newline, so a blank field reads the text of the next line.
    """
    return empty_to_null(strip_ws(F.regexp_extract(text, _line_pattern(label), 1)))


def description_field(text: Column) -> Column:
    """The narrative after ``Detailed Description`` up to a line starting with an end label."""
    ends = "|".join(_escape(lbl) for lbl in DESCRIPTION_END_LABELS)
    pattern = f"(?sdU)Detailed Description:?\\s*(.+?)\\n(?:{ends})"
    return empty_to_null(strip_ws(F.regexp_extract(text, pattern, 1)))


def coordinate_parts(text: Column) -> tuple[Column, Column, Column]:
    """``(matched, latitude text, longitude text)`` of ``Coordinates: (a, b)``."""
    pattern = f"{_FLAGS}Coordinates:?\\s*\\((.+?),\\s*(.+?)\\)"
    matched = text.rlike(pattern)
    a = strip_ws(F.regexp_extract(text, pattern, 1))
    b = strip_ws(F.regexp_extract(text, pattern, 2))
    return matched, a, b


def decode_text_pages(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``(path, content)`` rows to ``(path, text, error)`` for UTF-8 page files.

    Pages are the pieces between form feeds; the text is each page followed
    by a newline. Invalid UTF-8 gives a null text and an error. Columns named
    in ``keep`` are carried through.
    """
    raw = F.col("content").cast("string")
    valid = F.is_valid_utf8(raw)
    text = F.concat(F.replace(raw, F.lit("\f"), F.lit("\n")), F.lit("\n"))
    return files.select(
        "path",
        *(keep or []),
        F.when(valid, text).alias("text"),
        F.when(~valid, F.lit(NOT_UTF8)).alias("error"),
    )


def keep_pdf_paths(files: DataFrame) -> DataFrame:
    """Files whose path ends in ``.pdf`` exactly (case-sensitive)."""
    return files.where(F.col("path").endswith(".pdf"))


def scan_report_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List ``*.pdf`` files under ``folder`` (recursively) with their bytes."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.pdf")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return files.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def extract_fields(decoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``(path, text, error)`` rows to one structured row per report.

    ``error`` keeps a decoding error, else says when no label matched or
    when the coordinates are not numbers (then both coordinates are null and
    the other fields are kept). Columns named in ``keep`` are carried through
    after ``path``.
    """
    text = F.col("text")
    fields = {name: line_field(text, label) for name, label in LINE_FIELDS}
    matched, a, b = coordinate_parts(text)
    lat, lon = (F.when(x.rlike(_NUMBER), x.try_cast("double")) for x in (a, b))
    numeric = lat.isNotNull() & lon.isNotNull()
    description = description_field(text)
    any_field = F.lit(False)
    for c in [*fields.values(), description]:
        any_field = any_field | c.isNotNull()
    any_field = any_field | matched
    # A label with a blank value is still a labelled field.
    for _, label in LINE_FIELDS:
        any_field = any_field | text.rlike(_line_pattern(label))
    ts = parse_timestamp(fields["date_text"], REPORT_FORMATS)
    error = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(text.isNull(), F.lit(NO_TEXT))
        .when(~any_field, F.lit(NO_LABELS))
        .when(matched & ~numeric, F.lit(BAD_COORDINATES))
    )
    return decoded.select(
        "path",
        *(keep or []),
        fields["report_number"].alias("report_number"),
        fields["date_text"].alias("date_text"),
        ts.alias("ts"),
        fields["officer"].alias("officer"),
        fields["address"].alias("address"),
        F.when(numeric, lat).alias("latitude"),
        F.when(numeric, lon).alias("longitude"),
        description.alias("description"),
        fields["district"].alias("district"),
        fields["resolution"].alias("resolution"),
        day_name(ts).alias("day_of_week"),
        error.alias("error"),
    )


def file_status(files: DataFrame) -> DataFrame:
    """Each listed file's outcome, with its modification time, in one narrow pass.

    ``skipped`` (not ``.pdf``), ``undecodable``, ``no labels``,
    ``bad coordinates`` or ``ok``.
    """
    keep = ["modification_time"]
    extracted = extract_fields(decode_text_pages(files, keep), keep)
    status = (
        F.when(~F.col("path").endswith(".pdf"), F.lit("skipped"))
        .when(F.col("error") == F.lit(NOT_UTF8), F.lit("undecodable"))
        .when(F.col("error") == F.lit(NO_LABELS), F.lit("no labels"))
        .when(F.col("error") == F.lit(BAD_COORDINATES), F.lit("bad coordinates"))
        .when(F.col("error").isNotNull(), F.lit("other error"))
        .otherwise(F.lit("ok"))
    )
    return extracted.select("path", "modification_time", status.alias("status"))
