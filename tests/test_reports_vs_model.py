"""Report, policy and resume jobs against the plain-Python model, on the small and the odd tables."""

import datetime
import os

import pytest

import brute
from chainfeed.plans import blocks, chains, feed, sequence

EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def model(data_dir):
    return brute.block_messages(data_dir)


def _accepted(model):
    return {k: r for k, r in model.items() if r["error"] is None}


def _chain_of(data_dir):
    return {o["source_id"]: o["chain"].strip().lower() for o in brute.load(data_dir, "observers")}


def _day(ts):
    if ts >= 253402300800:
        return None
    return datetime.date(1970, 1, 1) + datetime.timedelta(days=ts // 86400)


def _micros(t):
    if t.tzinfo is None:
        t = t.replace(tzinfo=datetime.timezone.utc)
    return (t - EPOCH) // datetime.timedelta(microseconds=1)


def _within_rank(values, estimate, q):
    """The estimate is one of the values and one of its ranks lies within 1% of q * n."""
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return bool(ranks) and any(abs(r - q * n) <= max(1.0, 0.01 * n) for r in ranks)


def test_chain_daily_views(spark, data_dir, model):
    chain_of = _chain_of(data_dir)
    rows = [(chain_of[s], r) for (s, _), r in _accepted(model).items() if s in chain_of]
    cover, daily, upgrades = {}, {}, {}
    for c, r in rows:
        day = _day(r["block_ts"])
        cover.setdefault((c, day), set()).add(r["nonce"])
        daily[(c, day, r["header_type"])] = daily.get((c, day, r["header_type"]), 0) + 1
        upgrades.setdefault((c, r["header_type"]), []).append(r)
    want_cover = {k: (len(v), min(v), max(v), max(v) - min(v) + 1 - len(v)) for k, v in cover.items()}
    got_cover = {(r["chain"], r["day"]): (r["blocks"], r["min_num"], r["max_num"], r["missing"])
                 for r in chains.chain_coverage(spark, data_dir).collect()}
    assert got_cover == want_cover
    got_daily = {(r["chain"], r["day"], r["header_type"]): r["blocks"]
                 for r in chains.header_type_daily(spark, data_dir).collect()}
    assert got_daily == daily
    want_up = {k: (min(r["nonce"] for r in v), max(r["nonce"] for r in v), min(r["block_ts"] for r in v),
                   max(r["block_ts"] for r in v), len(v)) for k, v in upgrades.items()}
    got_up = {(r["chain"], r["header_type"]): (r["first_num"], r["last_num"], r["first_ts"], r["last_ts"], r["blocks"])
              for r in chains.header_upgrade_points(spark, data_dir).collect()}
    assert got_up == want_up


def test_approximate_chain_views(spark, data_dir, model):
    chain_of = _chain_of(data_dir)
    rows = [(chain_of[s], r) for (s, _), r in _accepted(model).items() if s in chain_of]
    per_day = {}
    for c, r in rows:
        if r["block_hash"]:
            per_day.setdefault((c, _day(r["block_ts"])), []).append(r["block_hash"])
    got = {(r["chain"], r["day"]): (r["deliveries"], r["distinct_blocks"])
           for r in chains.approx_distinct_blocks(spark, data_dir).collect()}
    assert set(got) == set(per_day)
    for k, hashes in per_day.items():
        deliveries, estimate = got[k]
        assert deliveries == len(hashes)
        assert abs(estimate - len(set(hashes))) <= 0.05 * len(set(hashes))
    lags = {}
    for c, r in rows:
        lags.setdefault(c, []).append(float(r["nonce"] - r["final_num"]))
    got_q = {r["chain"]: r for r in chains.approx_finality_lag_quantiles(spark, data_dir).collect()}
    assert set(got_q) == set(lags)
    for c, values in lags.items():
        assert got_q[c]["blocks"] == len(values)
        assert _within_rank(values, got_q[c]["p50"], 0.5)
        assert _within_rank(values, got_q[c]["p99"], 0.99)


def test_source_delay_and_finality(spark, data_dir, model):
    acc = _accepted(model)
    lag, delay = {}, {}
    for (s, q), r in acc.items():
        lag.setdefault(s, []).append(r["nonce"] - r["final_num"])
        delay.setdefault(s, []).append(((s, q), (_micros(r["received_at"]) - r["block_ts"] * 1_000_000) / 1e6))
    got = {r["source_id"]: r for r in sequence.finality_lag_stats(spark, data_dir).collect()}
    assert set(got) == set(lag)
    for s, values in lag.items():
        assert (got[s]["blocks"], got[s]["min_lag"], got[s]["max_lag"]) == (len(values), min(values), max(values))
        assert got[s]["avg_lag"] == pytest.approx(sum(values) / len(values))
    late = {(r["source_id"], r["seq"]): r["delay_s"] for r in sequence.late_blocks(spark, data_dir).collect()}
    want_late = {k: d for v in delay.values() for k, d in v if d > 60.0}
    assert set(late) == set(want_late)
    assert all(late[k] == pytest.approx(want_late[k]) for k in late)
    quant = {r["source_id"]: r for r in sequence.delivery_latency_quantiles(spark, data_dir).collect()}
    assert set(quant) == set(delay)
    for s, v in delay.items():
        values = [d for _, d in v]
        assert quant[s]["blocks"] == len(values)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _within_rank(values, quant[s][name], q)


def test_block_lists(spark, data_dir, model):
    acc = _accepted(model)
    by_hash = {}
    empties = {}
    for (s, q), r in acc.items():
        if r["block_hash"]:
            by_hash.setdefault((s, r["block_hash"].hex()), []).append(q)
        h, p = not r["block_hash"], not r["prev_hash"]
        if h or p:
            empties[(s, q)] = (r["nonce"], "both" if h and p else "hash" if h else "parent")
    want = {k: (len(v), min(v), max(v)) for k, v in by_hash.items() if len(v) >= 2}
    got = {(r["source_id"], r["hash_hex"]): (r["deliveries"], r["first_seq"], r["last_seq"])
           for r in sequence.redelivered_blocks(spark, data_dir).collect()}
    assert got == want
    got_e = {(r["source_id"], r["seq"]): (r["block_num"], r["empty_field"])
             for r in blocks.blocks_with_empty_hashes(spark, data_dir).collect()}
    assert got_e == empties
    audit = {(r["source_id"], r["seq"]): (r["block_num"], r["hash_hex"])
             for r in blocks.block_audit(spark, data_dir).collect()}
    assert audit == {k: (r["nonce"], r["block_hash"].hex()) for k, r in acc.items()}
    typed = {(r["source_id"], r["seq"]): (r["header_type"], r["parent_num"], bytes(r["parent_hash"]), bytes(r["payload"]))
             for r in blocks.typed_blocks(spark, data_dir).collect()}
    assert typed == {k: (r["header_type"], 0 if r["nonce"] == 0 else r["nonce"] - 1, r["prev_hash"], r["payload"])
                     for k, r in acc.items()}
    rejected = {(r["source_id"], r["seq"]): (r["error"], None if r["payload"] is None else bytes(r["payload"]))
                for r in blocks.rejected_messages(spark, data_dir).collect()}
    assert rejected == {k: (r["error"], r["payload"]) for k, r in model.items() if r["error"] is not None}


def test_header_tags(spark, data_dir, model):
    resolved = {(r["source_id"], r["seq"]): (r["header_type"], r["type_known"])
                for r in blocks.header_type_resolve(spark, data_dir).collect()}
    assert resolved == {k: (r["header_type"], r["type_known"]) for k, r in model.items()
                        if r["payload_ok"] and r["has_block_data"]}
    tags = {}
    for (s, _), r in model.items():
        if r["payload_ok"] and r["has_block_data"] and not r["type_known"]:
            tags.setdefault(r["header_type"], []).append((s, r["received_at"]))
    got = {r["header_type"]: (r["messages"], r["sources"], r["first_seen"], r["last_seen"])
           for r in blocks.unregistered_header_tags(spark, data_dir).collect()}
    want = {t: (len(v), len({s for s, _ in v}), min(x for _, x in v), max(x for _, x in v)) for t, v in tags.items()}
    assert {t: v[:2] for t, v in got.items()} == {t: v[:2] for t, v in want.items()}
    for t, v in want.items():
        assert _micros(got[t][2]) == _micros(v[2]) and _micros(got[t][3]) == _micros(v[3])


def test_policy_flags(spark, data_dir, model):
    pols = brute.policies(data_dir)
    bad = brute.first_bad(model)
    want = {}
    for (s, q), r in model.items():
        policy = pols.get(s, "halt")
        ok = r["error"] is None and (policy == "skip" or s not in bad or q < bad[s][0])
        want[(s, q)] = (policy, ok)
    got = {(r["source_id"], r["seq"]): (r["policy"], r["delivered"])
           for r in feed.error_policy_apply(spark, data_dir).collect()}
    assert got == want


def test_resume_after_commits(spark, data_dir, scratch_dir):
    resume = {}
    for c in brute.load(data_dir, "feed_commits"):
        resume[c["source_id"]] = max(resume.get(c["source_id"], c["last_seq"]), c["last_seq"])
    lay = brute.layouts(data_dir)
    pending = {}
    for m in brute.load(data_dir, "node_messages"):
        key = (m["source_id"], m["seq"])
        if m["topic"] != brute.TOPIC or key in pending:
            continue
        if m["source_id"] in resume and m["seq"] <= resume[m["source_id"]]:
            continue
        payload = bytes(m["payload"]) if m["payload"] is not None else None
        pending[key] = {**m, "payload": payload, **brute.decode(payload, lay)}
    want = brute.feed_lines(pending, brute.policies(data_dir))
    got = {(r["source_id"], r["seq"]): r["line"] for r in feed.block_feed_resume(spark, data_dir, scratch_dir).collect()}
    assert got == want
    commits = spark.read.parquet(f"{scratch_dir}/commits").collect()
    assert len({r["source_id"] for r in commits}) == len(commits)
    for r in commits:
        assert r["source_id"] not in resume or r["first_seq"] > resume[r["source_id"]]


def test_observer_block_misses(spark, data_dir, model, monkeypatch):
    # A tiny bucket width makes every chain span many buckets, exercising the carried counts.
    import chainfeed.operators.sequence as seqmod

    f = seqmod.rank_in_group
    monkeypatch.setattr(chains, "rank_in_group", lambda *a, **k: f(*a, **{**k, "width": 5}))
    chain_of = _chain_of(data_dir)
    chain_nums, mine = {}, {}
    for (s, _), r in _accepted(model).items():
        if s in chain_of:
            chain_nums.setdefault(chain_of[s], set()).add(r["nonce"])
            mine.setdefault(s, set()).add(r["nonce"])
    want = {}
    for s, nums in mine.items():
        lo, hi = min(nums), max(nums)
        span = sum(1 for n in chain_nums[chain_of[s]] if lo <= n <= hi)
        want[s] = (chain_of[s], lo, hi, len(nums), span, span - len(nums))
    got = {r["source_id"]: (r["chain"], r["min_num"], r["max_num"], r["delivered"], r["chain_blocks"], r["missing"])
           for r in chains.observer_block_misses(spark, data_dir).collect()}
    assert got == want


def test_feed_gap_report(spark, data_dir, model, scratch_dir):
    want = {}
    for (s, _), r in _accepted(model).items():
        k = (s, _day(r["block_ts"]))
        want[k] = want.get(k, 0) + 1
    got = {(r["source_id"], r["day"]): (r["accepted"], r["lines"], r["missing"])
           for r in feed.feed_gap_report(spark, data_dir, scratch_dir).collect()}
    assert got == {k: (n, n, 0) for k, n in want.items()}


def test_feed_gaps_sees_a_repeated_file(spark, data_root, scratch_dir):
    import glob
    import shutil

    d = os.path.join(data_root, "sf0.001")
    lines = feed.block_feed_skip(spark, d, scratch_dir)
    part = sorted(glob.glob(f"{scratch_dir}/feed/source_id=*/segment=1-*/part-*"))[0]
    # A made-up second copy of one segment file, as a writer retried without cleanup would leave.
    shutil.copy(part, part.replace("part-", "part-copy-"))
    with open(part) as f:
        extra = sum(1 for _ in f)
    report = feed.feed_gaps(lines, f"{scratch_dir}/feed").collect()
    assert sum(r["missing"] for r in report) == -extra
    assert sum(r["accepted"] for r in report) == lines.count()


def test_appending_runs_keep_one_init_per_source(spark, data_root, scratch_dir):
    from chainfeed.sinks.feed import read_feed

    d = os.path.join(data_root, "sf0.001")
    first = {(r["source_id"], r["seq"]) for r in feed.block_feed_batch(spark, d, scratch_dir).collect()}
    recovered = {(r["source_id"], r["seq"]) for r in feed.halted_recovery_feed(spark, d, scratch_dir).collect()}
    back = read_feed(spark, f"{scratch_dir}/feed").collect()
    inits = [r for r in back if r["line"] == brute.INIT]
    assert sorted(r["source_id"] for r in inits) == sorted({r["source_id"] for r in back})
    assert all(r["position"] == 0 for r in inits)
    # Every delivered line appears once: the first run's, then the recovered ones after them.
    assert len(back) - len(inits) == len(first) + len(recovered)
    assert not first & recovered
