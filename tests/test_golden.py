"""A hand-made ten-row incident table read from CSV, with every expected figure worked by hand."""

import pytest
from pyspark.sql import functions as F

from blotter.functions.display import percent_text, thousands, two_decimals
from blotter.functions.severity import SeverityTaxonomy
from blotter.operators import aggregates as agg
from blotter.operators import filters, geo, profile
from blotter.operators.classify import load_model
from blotter.operators.enrich import enrich
from blotter.operators.reports import keep_pdf_paths, scan_report_folder
from blotter.sources.incidents import read_incidents_csv

# Made-up incidents covering a year boundary, quoting, unmapped and lower-case
# categories, missing-value tokens, a missing coordinate, absent weekdays and ties.
GOLDEN = """Dates,Category,Descript,DayOfWeek,PdDistrict,Resolution,Address,Latitude (Y),Longitude (X)
2013-12-31 23:59:00,ARSON,ARSON OF A VEHICLE,Tuesday,SOUTH,NONE,1 ELM ST,-122.40,37.73
2014-01-01 00:00:00,LARCENY/THEFT,GRAND THEFT FROM AUTO,Wednesday,NORTH,NONE,2 OAK ST,-122.42,37.80
2014-01-06 12:30:00,LARCENY/THEFT,PETTY THEFT FROM AUTO,Monday,NORTH,NONE,2 OAK ST,-122.42,37.80
2014-03-07 18:15:00,ROBBERY,"ROBBERY, ARMED",Friday,SOUTH,"ARREST, BOOKED",3 ASH ST,-122.41,37.74
2014-03-07 18:45:00,ASSAULT,BATTERY,Friday,SOUTH,NONE,3 ASH ST,-122.41,37.74
2015-05-11 12:00:00,WARRANTS,WARRANT ARREST,Monday,SOUTH,"ARREST, BOOKED",4 FIR ST,-122.43,37.76
2015-05-13 23:53:00,NON-CRIMINAL,"LOST ""BLUE"", BAG",Wednesday,NORTH,NONE,5 YEW ST,,37.78
2015-05-13 18:05:00,KIDNAPPING,FALSE IMPRISONMENT,Wednesday,EAST,NONE,6 BAY ST,-122.39,37.77
2015-05-16 12:10:00,VANDALISM,GRAFFITI ON A WALL,Saturday,NA,None,7 BOX ST,-122.44,37.75
2015-05-16 01:00:00,arson,ARSON OF A VEHICLE,Saturday,EAST,NONE,8 GUM ST,-122.38,37.77
"""


@pytest.fixture(scope="module")
def incidents(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("golden") / "incidents.csv"
    path.write_text(GOLDEN)
    raw = read_incidents_csv(spark, str(path))
    return enrich(raw, SeverityTaxonomy.default()).orderBy("ts").cache()


def _by_time(incidents, column):
    return [r[column] for r in incidents.orderBy("received_at", "ts").collect()]


def test_reads_quotes_tokens_and_types(incidents):
    rows = {r["description"]: r for r in incidents.collect()}
    assert 'LOST "BLUE", BAG' in rows and "ROBBERY, ARMED" in rows
    assert rows["GRAFFITI ON A WALL"]["district"] is None and rows["GRAFFITI ON A WALL"]["resolution"] is None
    assert rows['LOST "BLUE", BAG']["longitude"] is None and rows['LOST "BLUE", BAG']["latitude"] == 37.78
    assert rows["BATTERY"]["latitude"] == 37.74 and rows["BATTERY"]["longitude"] == -122.41
    assert incidents.select("incident_id").distinct().count() == 10


def test_severity_by_row(spark, tmp_path):
    path = tmp_path / "g.csv"
    path.write_text(GOLDEN)
    enriched = enrich(read_incidents_csv(spark, str(path)), SeverityTaxonomy.default())
    by_category = [(r["category"], r["severity"]) for r in enriched.collect()]
    assert [s for _, s in by_category] == [5, 3, 3, 4, 0, 2, 1, 5, 2, 0]


def test_profile_figures(incidents):
    nulls = {r["column"]: r["nulls"] for r in profile.null_counts(incidents).collect()}
    assert nulls["district"] == 1 and nulls["resolution"] == 1 and nulls["longitude"] == 1
    assert nulls["category"] == 0 and nulls["latitude"] == 0


def test_header_metrics_unfiltered_and_default(incidents):
    m = agg.header_metrics(incidents).first()
    assert (m["total_incidents"], m["avg_severity"], m["top_district"]) == (10, 2.5, "SOUTH")
    view = filters.default_view(incidents)
    assert sorted(r["description"] for r in view.collect()) == sorted([
        "GRAND THEFT FROM AUTO", "PETTY THEFT FROM AUTO", "ROBBERY, ARMED", "WARRANT ARREST",
        'LOST "BLUE", BAG', "FALSE IMPRISONMENT"])
    d = agg.header_metrics(view).first()
    assert (d["total_incidents"], d["avg_severity"], d["top_district"]) == (6, 3.0, "NORTH")
    ranked = [(r["district"], round(r["avg_severity"], 6)) for r in agg.severity_by_district(view).collect()]
    assert ranked == [("EAST", 5.0), ("SOUTH", 3.0), ("NORTH", 2.333333)]
    text = agg.header_metrics(view).select(thousands("total_incidents"), two_decimals("avg_severity")).first()
    assert tuple(text) == ("6", "3.00")


def test_time_and_severity_aggregates(incidents):
    week = [(r["day_of_week"], r["incidents"]) for r in agg.counts_by_weekday(incidents).collect()]
    assert [n for _, n in week] == [2, 1, 3, 0, 2, 2, 0]
    months = [(r["year_month"], r["incidents"]) for r in agg.monthly_trend(incidents).collect()]
    assert months == [("2013-12", 1), ("2014-01", 2), ("2014-03", 2), ("2015-05", 5)]
    levels = [(r["severity"], r["incidents"]) for r in agg.severity_distribution(incidents, SeverityTaxonomy.default()).collect()]
    assert levels == [(0, 2), (1, 1), (2, 2), (3, 2), (4, 1), (5, 2)]
    share = agg.severity_share(incidents, SeverityTaxonomy.default()).select(percent_text("percent")).collect()
    assert [r[0] for r in share] == ["20.0%", "10.0%", "20.0%", "20.0%", "10.0%", "20.0%"]
    top = [(r["category"], r["incidents"]) for r in agg.ranked_values(incidents, "category", 3).collect()]
    assert top == [("LARCENY/THEFT", 2), ("ARSON", 1), ("ASSAULT", 1)]


def test_map_figures(incidents):
    c = geo.map_center(incidents).first()
    assert round(c["latitude"], 6) == 37.764 and round(c["longitude"], 6) == -122.411111
    assert geo.heat_points(incidents).count() == 9


def test_year_filters_and_empty_lists(incidents):
    assert filters.filter_years(incidents, []).count() == 10
    assert filters.filter_years(incidents, [2014]).count() == 4
    assert filters.apply_filters(incidents, years=[], districts=[], categories=[], levels=[]).count() == 10
    assert [r["year"] for r in filters.latest_years(incidents).collect()] == [2015, 2014]


def test_scan_report_folder_keeps_only_pdf(spark, tmp_path):
    folder = tmp_path / "reports" / "2024" / "03"
    folder.mkdir(parents=True)
    # Made-up report files with assorted extensions.
    (folder / "a.pdf").write_bytes(b"Report Number: 1\n")
    (folder / "b.PDF").write_bytes(b"Report Number: 2\n")
    (folder / "c.txt").write_bytes(b"Report Number: 3\n")
    files = keep_pdf_paths(scan_report_folder(spark, str(tmp_path / "reports")))
    assert [r["path"].rsplit("/", 1)[-1] for r in files.collect()] == ["a.pdf"]
    assert files.columns == ["path", "modification_time", "length", "content"]


def test_missing_model_loads_as_none(tmp_path):
    assert load_model(str(tmp_path / "nothing-here")) is None


def test_empty_input_defaults(spark, incidents):
    empty = incidents.where(F.lit(False))
    m = agg.header_metrics(empty).first()
    assert (m["total_incidents"], m["avg_severity"], m["top_district"]) == (0, 0.0, "N/A")
    assert [r["incidents"] for r in agg.counts_by_weekday(empty).collect()] == [0] * 7
    assert agg.district_category_matrix(empty).count() == 0
    assert geo.map_center(empty).first()["latitude"] is None
    assert profile.shape(empty).first()["rows"] == 0


def test_built_in_taxonomy_matches_the_table(spark, data_root):
    from blotter.sources.tables import taxonomy

    stored = taxonomy(spark, f"{data_root}/sf0.001")
    built_in = SeverityTaxonomy.default()
    assert stored.levels == built_in.levels
    assert stored.labels == built_in.labels and stored.colours == built_in.colours
