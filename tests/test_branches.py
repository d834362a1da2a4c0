"""Finality and reorganisations against the rules applied block by block in plain Python."""

import datetime
import random

import pytest

from chainfeed.operators import branches
from chainfeed.operators.branches import doubled_steps, finality_times, taken_back

START = datetime.datetime(2026, 5, 4)
SCHEMA = "chain string, source_id string, seq bigint, received_at timestamp, block_num int, block_hash binary, " \
         "parent_hash binary, final_num int"


def _history(seed):
    """Made-up deliveries of two chains: forks, gaps, re-sent blocks, parents nobody delivered, odd final numbers."""
    draw, rows = random.Random(seed), []
    for chain in "xy":
        tree = {(0, b"a"): b""}
        for num in range(1, draw.choice([2, 12, 40])):
            for name in draw.sample([b"a", b"b", b"c"], draw.choice([0, 1, 1, 1, 2, 3])):
                below = [h for n, h in tree if n == num - 1] or [b"z"]
                tree[num, name] = draw.choice(below + ([b"z"] if draw.random() < 0.1 else []))
        for source in range(3):
            blocks = sorted(b for b in tree if draw.random() < 0.8)
            for _ in range(draw.choice([0, 2])):
                blocks.insert(draw.randrange(len(blocks) + 1), draw.choice(list(tree)))
            for seq, (num, name) in enumerate(blocks):
                parent = tree[num, name] if draw.random() < 0.97 else b"b"
                at = START + datetime.timedelta(seconds=num + draw.random() * 3)
                rows.append((chain, f"{chain}{source}", seq * 3, at, num, name, parent,
                             max(0, num - draw.choice([0, 1, 2, 3, 20, -2]))))
    return rows


def _plain_finality(rows):
    parents, seen, final = {}, {}, {}
    for chain, _, _, at, num, name, parent, _ in rows:
        parents.setdefault((chain, num, name), set()).add((chain, num - 1, parent))
        seen[chain, num, name] = min(at, seen.get((chain, num, name), at))
    for chain, _, _, at, num, name, _, final_num in rows:
        branch, todo = set(), [(chain, num, name)]
        while todo:
            block = todo.pop()
            if block in parents and block not in branch:
                branch.add(block)
                todo += parents[block] if block[1] else []
        for block in branch:
            if block[1] <= final_num:
                final[block] = min(at, final.get(block, at))
    return {(*b, seen[b], max(seen[b], at)) for b, at in final.items()}


def _plain_taken_back(rows):
    first = {}
    for chain, source, seq, at, num, name, parent, _ in rows:
        found = (at, source, seq, parent)
        first[chain, num, name] = min(found, first.get((chain, num, name), found))

    def branch(chain, num, name):
        found = {num: name}
        while num and (chain, num, name) in first:
            num, name = num - 1, first[chain, num, name][3]
            found[num] = name
        return found

    last, had, events = {}, {}, set()
    for chain, source, seq, _, num, name, _, _ in sorted(rows, key=lambda r: (r[1], r[2])):
        new, old = branch(chain, num, name), branch(*last.get(source, (chain, num, name)))
        differ = [n for n in new if n in old and new[n] != old[n]]
        if differ:
            shared = max((n for n in new if old.get(n) == new[n]), default=None)
            events |= {(source, seq, n, h, shared, None if shared is None else new[shared])
                       for n, h in old.items() if n >= min(differ) and (n, h) in had[source]}
        last[source] = (chain, num, name)
        had.setdefault(source, set()).add((num, name))
    return events


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).selectExpr(
        "* except (block_num, final_num)", "cast(block_num as decimal(20,0)) block_num",
        "cast(final_num as decimal(20,0)) final_num")


def _values(frame):
    return [tuple(bytes(v) if isinstance(v, bytearray) else int(v) if type(v).__name__ == "Decimal" else v for v in r)
            for r in frame.collect()]


@pytest.mark.parametrize("seed", range(3))
def test_branches_equal_the_plain_rules(spark, seed):
    rows = _history(seed)
    frame = _frame(spark, rows)
    found = _values(finality_times(frame))
    assert len(found) == len(set(found)) and set(found) == _plain_finality(rows)
    found = _values(taken_back(frame))
    assert len(found) == len(set(found)) and set(found) == _plain_taken_back(rows)


def test_finality_rounds_carry_narrow_keys_and_keep_odd_rows(spark, monkeypatch):
    at = [START + datetime.timedelta(seconds=s) for s in range(3)]
    # Made up for the test: a block sent twice, one of its deliveries without a final number, and a missing time.
    frame = _frame(spark, [("x", "s", 0, at[0], 0, b"a", b"", 0), ("x", "s", 1, at[1], 1, b"b", b"a", 0),
                           ("x", "s", 2, at[2], 2, b"c", b"b", None), ("x", "s", 3, at[1], 2, b"c", b"b", 1),
                           ("x", "s", 4, None, 3, b"d", b"c", 0)])
    keys = []
    monkeypatch.setattr(branches, "doubled_steps", lambda parents: keys.append(dict(parents.dtypes)) or doubled_steps(parents))
    assert sorted(_values(finality_times(frame))) == [
        ("x", 0, b"a", at[0], at[0]), ("x", 1, b"b", at[1], at[1]), ("x", 2, b"c", at[1], at[2])]
    # Hashes would make up most of what each round shuffles.
    assert keys == [{"block": "bigint", "up": "bigint"}]


def test_no_deliveries(spark):
    frame = spark.createDataFrame([], SCHEMA)
    assert finality_times(frame).count() == 0 and taken_back(frame).count() == 0
