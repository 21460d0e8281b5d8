"""Conversation repair against a search over all edits."""

import random
from functools import cache
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from blotter.llm.dialogues import audit_conversations, cheapest_edits, repair_conversations


def best_by_search(symbols: str) -> tuple[int, str]:
    """Least cost and first audit over all edits, without runs or matrices."""
    follows = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    @cache
    def best(at: int, last: str, inserted: int) -> tuple[int, str]:
        options = [(0, "")] if at == len(symbols) and last in ("", "a") else []
        reply = "a" if last == "u" else "u"
        if inserted < 3:
            cost, audit = best(at, reply, inserted + 1)
            options.append((cost + 5, "I" + audit))
        if at < len(symbols):
            symbol = symbols[at]
            ways = [("D", 2, last)]
            if symbol != "-":
                extra = 5 if symbol.isupper() else 0
                ways.append(("R", 1 + extra, reply))
                if (last, symbol.lower()) in follows:
                    ways.append(("K", extra, symbol.lower()))
            for edit, paid, now in ways:
                cost, audit = best(at + 1, now, 0)
                options.append((cost + paid, edit + audit))
        return min(options) if options else (10**9, "")

    return best(0, "", 0)


def runs(symbols: str):
    return ((symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols))


def test_cheapest_edits_equal_a_search():
    rng = random.Random(4)
    for _ in range(3000):
        symbols = "".join(rng.choice("suaxSUAX--uuaa") * rng.choice((1, 1, 1, 2, 5)) for _ in range(rng.randrange(7)))
        assert cheapest_edits(runs(symbols)) == best_by_search(symbols), symbols


@pytest.mark.parametrize("symbol", list("suaxSUAX-"))
def test_long_runs(symbol):
    symbols = "s" + symbol * 150 + "a"
    assert cheapest_edits(runs(symbols)) == best_by_search(symbols)
    cost, audit = cheapest_edits([(symbol, 50_001)])
    assert len(audit) >= 50_001 and cost >= 0


# The turns are made up for the test.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 2, "assistant", "Hi."),
    (1, 5, "user", "And then"), (1, 6, "user", "What now?"), (1, 7, "user", " \n"),
    (2, None, "user", "No number."), (2, 3, None, "Odd one."), (2, 3, "assistant", None),
    (3, 1, "assistant", "Alone."), (None, None, None, None),
]


def test_repaired_turns(spark):
    rows = spark.createDataFrame([(*x, "extra") for x in TURNS], "conv_id long, turn long, role string, text string, audit string")
    audits = audit_conversations(rows)
    found = {x.conv_id: tuple(x)[1:] for x in audits.collect()}
    assert found[1] == (2, 1, 1, 1, 3, 8, "KKKDDDD")
    assert found[2] == (0, 1, 0, 0, 2, 3, "KRD")
    assert found[3] == (0, 0, 0, 0, 0, 2, "D")
    assert found[None] == (0, 1, 0, 0, 0, 2, "D")
    repaired = repair_conversations(rows, audits).orderBy("conv_id", "position").collect()
    assert [tuple(x)[1:] for x in repaired if x.conv_id == 2] == [(0, None, "K", "user", "No number."), (1, 3, "R", "assistant", "Odd one.")]
    roles = "".join(x.role[0] for x in repaired if x.conv_id == 1)
    assert roles == "s" + "ua" * (len(roles) // 2) and {x.conv_id for x in repaired} == {1, 2}
    assert audit_conversations(rows.limit(0)).count() == 0
    assert repair_conversations(rows.limit(0), audits.limit(0)).count() == 0


def test_one_conversation_over_many_batches(spark):
    rows = spark.range(30_000).select(
        F.lit(7).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.col("id"), F.lit(".")).alias("text"),
    )
    audits = audit_conversations(rows)
    assert tuple(audits.first())[1:] == (0, 0, 0, 0, 0, 0, "K" * 30_000)
    assert repair_conversations(rows, audits).where("position = turn and edit = 'K'").count() == 30_000
