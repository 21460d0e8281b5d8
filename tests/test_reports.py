"""Report decoding and extraction against a plain-Python statement of the rules."""

import pytest
from pyspark.sql import functions as F

from blotter.operators import reports as rep
from blotter.plans import reports
from tests.reports_reference import decode, extract

# Made-up report text for the tests.
SAMPLE = (
    "Report Number: 2024-000123\n"
    "Date & Time: 2024-03-15 21:40\n"
    "Reporting Officer: Officer A. Example\n"
    "Incident Location: 12 Sample Street\n"
    "Coordinates: (37.7801, -122.4102)\n"
    "Detailed Description: A laptop was taken\n"
    "from a locked car.\n"
    "Police District: North\n"
    "Resolution: None\n"
    "Suspect Description: Not seen\n"
)


def _extract_one(spark, text):
    df = spark.createDataFrame([("r.pdf", text, None)], "path string, text string, error string")
    return rep.extract_fields(df).first().asDict()


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_decode_and_extract_match_plain_python(spark, data_root, table_set):
    tables_dir = f"{data_root}/{table_set}"
    files = spark.read.parquet(f"{tables_dir}/report_files.parquet").select("path", "content").collect()
    expected = {}
    for r in files:
        if not r["path"].endswith(".pdf"):
            continue
        text, err = decode(bytes(r["content"]))
        expected[r["path"]] = (text, extract(text, err))
    decoded = {r["path"]: r for r in reports.decode_report_files(spark, tables_dir).collect()}
    assert set(decoded) == set(expected)
    for path, (text, _) in expected.items():
        assert decoded[path]["text"] == text
        assert (decoded[path]["error"] is None) == (text is not None)
    got = {r["path"]: r.asDict() for r in reports.extract_report_fields(spark, tables_dir).collect()}
    assert set(got) == set(expected)
    for path, (_, want) in expected.items():
        row = got[path]
        for key, value in want.items():
            if key == "error":
                assert (row["error"] is None) == (value is None), (path, row["error"], value)
            else:
                assert row[key] == value, (path, key, row[key], value)


def test_sample_report(spark):
    row = _extract_one(spark, SAMPLE)
    assert row["report_number"] == "2024-000123"
    assert row["date_text"] == "2024-03-15 21:40"
    assert str(row["ts"]) == "2024-03-15 21:40:00"
    assert row["officer"] == "Officer A. Example"
    assert row["address"] == "12 Sample Street"
    assert (row["latitude"], row["longitude"]) == (37.7801, -122.4102)
    assert row["description"] == "A laptop was taken\nfrom a locked car."
    assert (row["district"], row["resolution"], row["day_of_week"], row["error"]) == ("North", "None", "Friday", None)


def test_report_variants(spark):
    assert _extract_one(spark, SAMPLE.replace("Report Number:", "Report Number"))["report_number"] == "2024-000123"
    crlf = _extract_one(spark, SAMPLE.replace("\n", "\r\n"))
    assert crlf["report_number"] == "2024-000123" and crlf["description"] == "A laptop was taken\r\nfrom a locked car."
    blank = _extract_one(spark, SAMPLE.replace("Officer A. Example", ""))
    assert blank["officer"] == "Incident Location: 12 Sample Street"
    road = _extract_one(spark, SAMPLE.replace("from a locked car.", "from Resolution Road."))
    assert road["resolution"] == "Road."
    late = _extract_one(spark, SAMPLE.replace("2024-03-15 21:40", "last night"))
    assert late["date_text"] == "last night" and late["ts"] is None and late["day_of_week"] is None
    words = _extract_one(spark, SAMPLE.replace("(37.7801, -122.4102)", "(north, west)"))
    assert words["latitude"] is None and words["longitude"] is None and words["error"] is not None
    assert words["report_number"] == "2024-000123"
    short = _extract_one(spark, SAMPLE.split("Police District")[0])
    assert short["description"] is None and short["district"] is None and short["resolution"] is None
    none = _extract_one(spark, "nothing to see here\n")
    assert none["error"] is not None and all(none[k] is None for k in ["report_number", "officer", "latitude"])


def test_bad_file_yields_error_row(spark):
    # Made-up file contents: one valid page file and one invalid UTF-8 file.
    files = spark.createDataFrame(
        [("a.pdf", bytearray(b"Report Number: 1\fResolution: NONE")), ("b.pdf", bytearray(b"\xff\xfe\x00bad"))],
        "path string, content binary",
    )
    rows = {r["path"]: r for r in rep.decode_text_pages(files).collect()}
    assert rows["a.pdf"]["text"] == "Report Number: 1\nResolution: NONE\n" and rows["a.pdf"]["error"] is None
    assert rows["b.pdf"]["text"] is None and rows["b.pdf"]["error"] is not None


def test_only_pdf_paths_are_kept(spark, data_root):
    out = reports.decode_report_files(spark, f"{data_root}/sf0.01")
    assert out.where(~F.col("path").endswith(".pdf")).count() == 0
