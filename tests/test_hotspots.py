"""Hotspots against comparing all incidents."""

import math
from collections import Counter, defaultdict

import pytest

from blotter.operators.hotspots import hotspot_places, in_hotspots
from blotter.operators.versions import latest_versions
from blotter.plans import maps
from blotter.plans.common import enriched_incidents

METRES = 2 * 6_371_000


def metres(a, b):
    across = math.sin(math.radians(b[0] - a[0]) / 2) ** 2
    along = math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return METRES * math.asin(math.sqrt(min(1, across + along)))


def plain_hotspots(rows, one_in):
    """Hotspot of each incident id, by comparing every place with every other."""
    at = {r[0]: (r[1], r[2]) for r in rows if r[1] is not None and r[2] is not None and abs(r[1]) <= 90 and abs(r[2]) <= 180 and (r[1], r[2]) != (90, -120.5)}
    count = Counter(at.values())
    near = {p: [q for q in count if abs(p[0] - q[0]) < 0.002 and metres(p, q) <= 200] for p in count}
    dense = {p for p in count if sum(count[q] for q in near[p]) * one_in >= len(at)}
    lowest = defaultdict(lambda: math.inf)
    for k, p in at.items():
        lowest[p] = min(lowest[p], k)
    spot = {}
    for start in dense:
        if start in spot:
            continue
        group, todo = {start}, [start]
        while todo:
            new = {q for q in near[todo.pop()] if q in dense} - group
            group |= new
            todo += new
        spot |= dict.fromkeys(group, min(lowest[p] for p in group))
    for p in count.keys() - dense:
        options = [(metres(p, q), spot[q]) for q in near[p] if q in dense]
        if options:
            spot[p] = min(options)[1]
    return {k: spot[p] for k, p in at.items() if p in spot}


@pytest.mark.parametrize("table_set,one_in", [("sf0.01", 1000), ("sf0.01", 150), ("odd", 1000)])
def test_hotspots_equal_all_comparisons(spark, data_root, table_set, one_in):
    folder = f"{data_root}/{table_set}"
    current = latest_versions(enriched_incidents(spark, folder)).select("incident_id", "latitude", "longitude", "severity")
    rows = [tuple(x) for x in current.collect()]
    want = plain_hotspots(rows, one_in)
    assert dict(in_hotspots(current, hotspot_places(current, one_in=one_in)).select("incident_id", "hotspot_id").collect()) == want
    if one_in == 1000:
        found = {x.hotspot_id: (x.incidents, round(x.avg_severity, 6)) for x in maps.crime_hotspots(spark, folder).collect()}
        levels = defaultdict(list)
        for k, _, _, severity in rows:
            if k in want:
                levels[want[k]].append(severity)
        assert found == {k: (len(v), round(sum(v) / len(v), 6)) for k, v in levels.items()}


def test_no_incidents_no_hotspots(spark):
    none = spark.createDataFrame([(1, None, 5.0, 3), (2, 90.0, -120.5, 3)], "incident_id long, latitude double, longitude double, severity int")
    assert hotspot_places(none).count() == 0
