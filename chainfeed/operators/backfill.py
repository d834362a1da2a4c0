"""Which observers to ask again for the block numbers that a chain is missing.

An observer can be asked for every number between the smallest and the largest that
it delivered.  Both bounds were delivered, so no hole reaches across one: all numbers
of a hole can be asked of the same observers, and so can all holes between two
neighbouring bounds (a stretch).  The choice is thus made once per stretch, over a few
rows per observer, however many holes there are and however long they are.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainfeed.functions import DEC20
from chainfeed.operators.sequence import SEQ_BUCKET, running_maxes_before
from chainfeed.storage import cut_lineage


def _choose(stretches: pd.DataFrame, observers: pd.DataFrame) -> pd.DataFrame:
    """The observer to ask in each stretch of one chain, going up.

    The one asked last is kept while it reaches far enough; then comes the one that
    reaches furthest, which leaves the fewest observers to ask.
    """
    waiting = sorted(zip(observers["min_num"], observers["max_num"], observers["source_id"]), reverse=True)
    furthest, asked, chosen = None, None, []
    starts = sorted(stretches["stretch"])
    for start in starts:
        while waiting and waiting[-1][0] <= start:
            _, top, source = waiting.pop()
            if furthest is None or top > furthest[0] or (top == furthest[0] and source < furthest[1]):
                furthest = top, source
        if asked is None or asked[0] <= start:
            asked = furthest if furthest is not None and furthest[0] > start else None
        chosen.append(asked and asked[1])
    chain = stretches["chain"].iloc[0] if starts else None
    return pd.DataFrame({"chain": [chain] * len(starts), "stretch": starts, "source_id": chosen}, dtype="object")


def plan_backfill(deliveries: DataFrame, width: int = SEQ_BUCKET) -> DataFrame:
    """The holes of each chain (chain, first_num, last_num, blocks) and the observer to ask for each.

    ``deliveries`` (chain, source_id, block_num decimal(20,0)) may repeat.  ``source_id`` is
    NULL for a hole that lies in no observer's range.
    """
    observers = cut_lineage(deliveries.groupBy("chain", "source_id").agg(
        F.min("block_num").alias("min_num"), F.max("block_num").alias("max_num")))
    bounds = observers.select("chain", F.explode(F.array("min_num", "max_num")).alias("block_num")).distinct() \
        .withColumn("bound", F.col("block_num"))
    numbers = deliveries.select("chain", "block_num").distinct().join(bounds, ["chain", "block_num"], "left")
    below = running_maxes_before(numbers, "chain", "block_num", {"below": "block_num", "stretch": "bound"}, width)
    holes = cut_lineage(below.where(F.col("block_num") - F.col("below") > 1).select(
        "chain", "stretch", (F.col("below") + 1).cast(DEC20).alias("first_num"),
        (F.col("block_num") - 1).cast(DEC20).alias("last_num"),
        (F.col("block_num") - F.col("below") - 1).cast(DEC20).alias("blocks")))
    asked = holes.select("chain", "stretch").distinct().groupBy("chain").cogroup(observers.groupBy("chain")) \
        .applyInPandas(_choose, "chain string, stretch decimal(20,0), source_id string")
    return holes.join(asked, ["chain", "stretch"]).select("chain", "first_num", "last_num", "source_id", "blocks")
