"""The backfill plan against its rule applied number by number in plain Python."""

import itertools
import os
import random

import pytest

import brute
from chainfeed.operators.backfill import plan_backfill
from chainfeed.plans.chains import backfill_plan

SCHEMA = "chain string, source_id string, block_num decimal(20,0)"


def _plain_plan(deliveries):
    """deliveries: {chain: {source: numbers}}, with ranges short enough to walk."""
    plan = []
    for chain, sources in deliveries.items():
        have = set().union(*sources.values())
        asked, last = None, None
        for num in range(min(have), max(have)):
            if num in have:
                continue
            able = {s for s, nums in sources.items() if min(nums) <= num <= max(nums)}
            if asked not in able:
                asked = min(able, key=lambda s: (-max(sources[s]), s), default=None)
            if last and last[2] == num - 1 and last[3] == asked:
                last[2] = num
            else:
                last = [chain, num, num, asked]
                plan.append(last)
    return {(c, a, b, s, b - a + 1) for c, a, b, s in plan}


def _rows(frame):
    rows = [(r["chain"], int(r["first_num"]), int(r["last_num"]), r["source_id"], int(r["blocks"]))
            for r in frame.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_plan_equals_the_rule_and_asks_fewest(spark):
    draw, made = random.Random(3), {}
    for chain in map(str, range(60)):
        made[chain] = {}
        for source in "abcdef"[:draw.choice([1, 2, 4, 6])]:
            start, length = draw.randrange(60), draw.choice([1, 10, 25])
            made[chain][source] = set(draw.sample(range(start, start + length), draw.randrange(1, 1 + min(length, 5))))
    rows = [(c, s, n) for c, sources in made.items() for s, nums in sources.items() for n in nums]
    frame = spark.createDataFrame(rows + rows[::3], "chain string, source_id string, block_num int") \
        .selectExpr("chain", "source_id", "cast(block_num as decimal(20,0)) block_num")
    found = _rows(plan_backfill(frame, width=8))
    assert found == _plain_plan(made)
    for chain, sources in made.items():
        mine = [r for r in found if r[0] == chain and r[3] is not None]
        used = {r[3] for r in mine}

        def covers(some):
            return all(any(min(sources[s]) <= r[1] and r[2] <= max(sources[s]) for s in some) for r in mine)

        assert not any(covers(some) for some in itertools.combinations(sources, max(0, len(used) - 1)) if used)


def test_holes_span_the_unsigned_range(spark):
    top = 2 ** 64 - 1
    frame = spark.sql(f"""SELECT * FROM VALUES ('c', 'a', 0BD), ('c', 'a', {top}BD), ('c', 'b', 5BD) AS t(chain, source_id, n)""") \
        .selectExpr("chain", "source_id", "cast(n as decimal(20,0)) block_num")
    assert _rows(plan_backfill(frame)) == {("c", 1, 4, "a", 4), ("c", 6, top - 1, "a", top - 6)}
    assert _rows(plan_backfill(spark.createDataFrame([], SCHEMA))) == set()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_landed_messages(spark, data_root, name):
    d = os.path.join(data_root, name)
    chain_of = {o["source_id"]: o["chain"].strip().lower() for o in brute.load(d, "observers")}
    made = {}
    for (source, _), r in brute.block_messages(d).items():
        if r["error"] is None and source in chain_of:
            made.setdefault(chain_of[source], {}).setdefault(source, set()).add(r["nonce"])
    holes = set()
    for chain, sources in made.items():
        have = sorted(set().union(*sources.values()))
        holes |= {(chain, a + 1, b - 1, b - a - 1) for a, b in zip(have, have[1:]) if b > a + 1}
    found = _rows(backfill_plan(spark, d))
    assert {(c, a, b, n) for c, a, b, _, n in found} == holes
    for chain, first, last, source, _ in found:
        able = {s for s, nums in made[chain].items() if min(nums) <= first and last <= max(nums)}
        assert source in able or (source is None and not able)
