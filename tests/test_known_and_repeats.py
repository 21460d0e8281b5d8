"""What was known around points, and near-repeat risk, against reference SQL that forms all pairs."""

import pytest

from blotter.operators.repeats import near_repeat_risk
from blotter.plans import maps
from blotter.plans.sql import oracle_query
from tests.oracle import assert_same


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job", [("known_around_points", maps.known_around_points), ("near_repeat_risk", maps.repeat_risk_per_category)])
def test_matches_reference_sql(spark, data_root, table_set, name, job):
    folder = f"{data_root}/{table_set}"
    assert_same(job(spark, folder), folder, oracle_query(name))


def test_exactly_two_weeks_apart_is_soon(spark):
    rows = spark.sql("""SELECT * FROM VALUES (1L, 'A', 10D, 20D, TIMESTAMP_NTZ'2018-01-01 12:00:00.5'), (2L, 'A', 10D, 20D, TIMESTAMP_NTZ'2018-01-15 12:00:00.5'),
        (3L, 'A', 10D, 20.001D, TIMESTAMP_NTZ'2018-01-15 12:00:00.6'), (4L, 'B', 10D, 20D, TIMESTAMP_NTZ'2018-01-01'), (5L, 'A', 50D, 20D, TIMESTAMP_NTZ'2018-01-15')
        AS t(incident_id, category, latitude, longitude, ts)""")
    assert [tuple(x)[:5] for x in near_repeat_risk(rows).collect()] == [("A", 4, 3, 5, 2)]
