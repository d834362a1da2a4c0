"""The choice of final blocks against the rule applied number by number in plain Python."""

import random

from chainfeed.operators.finalchain import chosen_blocks
from chainfeed.plans.final_chain import final_chain_feed
from chainfeed.sinks.feed import read_feed
from chainfeed.spec import INIT_LINE


def _choose(blocks):
    """blocks: {number: {hash: parent}} of one chain."""
    chosen, above = set(), None
    for num in range(max(blocks), -1, -1):
        here = blocks.get(num, {})
        if above is None:
            found = min(here, default=None)
        else:
            found = above if above in here else None
        if found is not None:
            chosen.add((num, found))
        above = None if found is None else here[found]
    return chosen


def test_choice_equals_the_rule(spark):
    # Made-up chains with short and long forks, missing blocks and parents that nobody delivered.
    rng = random.Random(5)
    rows, want = [], set()
    for chain in map(str, range(40)):
        blocks = {}
        for num in range(rng.choice([1, 5, 40])):
            hashes = rng.sample([b"a", b"b", b"c"], rng.choice([0, 1, 1, 2, 2, 3]))
            if hashes:
                blocks[num] = {h: rng.choice([b"a", b"a", b"b", b"b", b"c", b"x"]) for h in hashes}
        if chain == "0":  # two branches that never meet
            blocks = {num: {b"a": b"a", b"b": b"b"} for num in range(40)} | {40: {b"c": b"b"}}
        if blocks:
            want |= {(chain, *x) for x in _choose(blocks)}
        rows += [(chain, num, h, p) for num, here in blocks.items() for h, p in here.items()]
    df = spark.createDataFrame(rows, "chain string, block_num int, block_hash binary, parent_hash binary") \
        .selectExpr("chain", "cast(block_num as decimal(20,0)) block_num", "block_hash", "parent_hash")
    got = [(r["chain"], int(r["block_num"]), bytes(r["block_hash"])) for r in chosen_blocks(df).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_feed_holds_each_final_block_once_in_order(spark, data_root, scratch_dir):
    rows = final_chain_feed(spark, f"{data_root}/sf0.001", scratch_dir + "/out").collect()
    want = {}
    for r in sorted(rows, key=lambda r: r["block_num"]):
        want.setdefault(r["chain"], [INIT_LINE]).append(r["line"])
    got = {}
    for r in sorted(read_feed(spark, scratch_dir + "/out/feed").collect(), key=lambda r: r["position"]):
        got.setdefault(r["source_id"], []).append(r["line"])
    assert rows and got == want
    assert len({(r["chain"], r["block_num"]) for r in rows}) == len(rows)
