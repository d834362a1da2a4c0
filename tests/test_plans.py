"""Plan shape: pushdown into the scan, no shuffle before decoding, no hot-key partitioning."""

import os
import re

from chainfeed.operators.blocks import project_blocks, render_feed
from chainfeed.operators.sequence import previous_in_source
from chainfeed.plans.common import decoded_blocks, typed


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_columns_reach_the_scan(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    plan = _plan(decoded_blocks(spark, d).select("source_id", "seq", "error"))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,SaveBlock)]" in plan
    assert "ReadSchema: struct<source_id:string,seq:bigint,topic:string,payload:binary>" in plan


def test_decode_to_line_is_one_stage(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    plan = _plan(render_feed(project_blocks(decoded_blocks(spark, d, payload=True))))
    assert plan.count("Exchange") == 1  # the landing-copy removal only
    # Copies are removed before decoding, so decoding, checks and line share the stage above it.
    above_exchange = plan.split("Exchange")[0]
    assert "MapInArrow" in above_exchange and "concat_ws" in above_exchange


def test_analytics_shuffle_carries_no_payload(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    plan = _plan(typed(spark, d).select("source_id", "seq", "block_num"))
    assert plan.count("Exchange") == 1
    exchange = [line for line in plan.splitlines() if "Exchange" in line][0]
    assert not re.search(r"\bpayload#", exchange)
    assert "MapInArrow" in plan.split("Exchange")[-1]


def test_ordered_scan_partitions_rows_by_source_and_bucket(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    t = typed(spark, d).select("source_id", "seq", "block_num")
    plan = _plan(previous_in_source(t, ["block_num"]))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert any("source_id" in line and "_seq_bucket" in line for line in exchanges)
