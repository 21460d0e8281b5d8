"""Closest descriptions against comparing every typed text with every recorded one."""

import math
import re
from collections import Counter, defaultdict

import pytest

from blotter.operators.closest import closest_texts
from blotter.operators.versions import latest_versions
from blotter.plans import classifier
from blotter.plans.common import enriched_incidents


def split(text):
    words = re.findall(r"\w{2,}", text.lower())
    return Counter(words + [f"{a} {b}" for a, b in zip(words, words[1:])])


def plain_matches(typed, recorded):
    """``{typed: [(similarity, recorded), ...]}`` with the best five of each."""
    counts = {t: split(t) for t in recorded}
    frequency = Counter(x for c in counts.values() for x in c)

    def unit(count):
        weights = {x: n * (math.log((1 + len(recorded)) / (1 + frequency[x])) + 1) for x, n in count.items()}
        length = math.sqrt(sum(w * w for w in weights.values()))
        return {x: w / length for x, w in weights.items()}

    vectors = {t: unit(c) for t, c in counts.items()}
    found = {}
    for text in typed:
        own = unit(split(text))
        scores = [(round(sum(w * v[x] for x, w in own.items() if x in v), 9), t) for t, v in vectors.items()]
        found[text] = sorted(((s, t) for s, t in scores if s > 0), key=lambda x: (-x[0], x[1]))[:5]
    return found


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_matches_equal_all_comparisons(spark, data_root, table_set):
    folder = f"{data_root}/{table_set}"
    by_text = defaultdict(list)
    for row in latest_versions(enriched_incidents(spark, folder)).select("description", "incident_id").where("description IS NOT NULL").collect():
        by_text[row.description.lower()].append(row.incident_id)
    requests = spark.read.parquet(f"{folder}/prediction_requests.parquet").where("description IS NOT NULL").select("description").distinct()
    typed = [x.description for x in requests.collect()]
    matches = plain_matches({x.lower() for x in typed}, list(by_text))
    want = {(t, k + 1, m, s, len(by_text[m]), max(by_text[m])) for t in typed for k, (s, m) in enumerate(matches[t.lower()])}
    got = [tuple(x) for x in classifier.closest_descriptions(spark, folder).collect()]
    assert len(got) == len(want) and len(want) > 100
    near = {x[:3] + x[4:]: x[3] for x in got}
    assert near.keys() == {x[:3] + x[4:] for x in want}
    assert all(abs(near[x[:3] + x[4:]] - x[3]) < 2e-9 for x in want)


def test_skipped_terms_lose_nothing(spark):
    # Made-up texts that nearly all share their most frequent words.
    recorded = [f"theft from {w} reported late {k % 7}x" for k, w in enumerate(["auto", "shop", "home"] * 60)]
    recorded = sorted({f"{t} {chr(97 + k % 26) * 3}" for k, t in enumerate(recorded)}) + ["late", "nothing alike"]
    typed = ["late", "theft", "from home", "shop reported", "zzz late zzz", "unseen words"]
    ours = spark.createDataFrame(list(enumerate(typed)), "typed long, text string")
    theirs = spark.createDataFrame(list(enumerate(recorded)), "recorded long, text string")
    got = defaultdict(list)
    for x in closest_texts(ours, theirs).orderBy("typed", "rank").collect():
        got[typed[x.typed]].append(recorded[x.recorded])
    want = plain_matches(typed, recorded)
    assert dict(got) == {t: [m for _, m in found] for t, found in want.items() if found}
