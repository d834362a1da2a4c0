"""The walk along parent hashes, against following them one by one."""

import random

import pytest
from pyspark.sql import functions as F

from chainfeed.operators import chainwalk

SCHEMA = "chain string, hash string, block_num bigint, parent string"


def follow(nodes, start):
    by_hash = {(c, h): (n, p) for c, h, n, p in nodes}
    chain, name, number, parent = start
    found, seen = [(chain, 0, number, name)], {name}
    while (chain, parent) in by_hash and parent not in seen:
        seen.add(parent)
        number, above = by_hash[chain, parent]
        found.append((chain, len(found), number, parent))
        parent = above
    return found


def tables(spark, nodes, starts):
    return [spark.createDataFrame(rows, SCHEMA).withColumn("block_num", F.col("block_num").cast("decimal(20,0)"))
            for rows in (nodes, starts)]


@pytest.mark.parametrize("seed", range(4))
def test_walk_equals_following_each_parent(spark, seed):
    """Chains made up with forks, gaps, wrong parents and cycles."""
    rng = random.Random(seed)
    nodes, starts = [], []
    for chain in "abcdef":
        levels = []
        for number in range(60):
            if rng.random() < 0.05:
                continue
            names = [f"{number}.{i}" for i in range(2 if rng.random() < 0.1 else 1)]
            for name in names:
                parent = rng.choice(levels[-1]) if levels else None
                if levels and chain in "cdef" and rng.random() < 0.05:
                    parent = f"{rng.randrange(60)}.0"
                nodes.append((chain, name, number, parent))
            levels.append(names)
        start = nodes[-1]
        if chain == "f":
            # Another delivery of the top block names another parent.
            start = (*start[:3], f"{rng.randrange(60)}.0")
        starts.append(start)
    got = chainwalk.walk_parents(*tables(spark, nodes, starts), bucket=16).collect()
    assert sorted(map(tuple, got)) == sorted(row for start in starts for row in follow(nodes, start))


def test_rounds_do_not_grow_with_an_unforked_chain(spark, monkeypatch):
    written, real = [], chainwalk.cut_lineage
    monkeypatch.setattr(chainwalk, "cut_lineage", lambda df: written.append(1) or real(df))
    counts = []
    for length in (10, 5000):
        nodes = [("a", str(n), n, str(n - 1)) for n in range(length)]
        written.clear()
        assert chainwalk.walk_parents(*tables(spark, nodes, nodes[-1:])).count() == length
        counts.append(len(written))
    assert counts[0] == counts[1]
