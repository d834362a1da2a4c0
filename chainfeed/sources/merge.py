"""Combine several observers' message streams into one message table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MERGED_COLUMNS = ["source_id", "seq", "topic", "version", "payload", "error"]


def merge_shards(streams) -> DataFrame:
    """UNION ALL of message DataFrames; every delivery is kept.

    ``streams`` is a list of DataFrames, or a dict from source_id to a
    DataFrame without a source_id column.  A missing ``error`` column means the
    rows were read without error.
    """
    if isinstance(streams, dict):
        streams = [df.withColumn("source_id", F.lit(source)) for source, df in streams.items()]
    aligned = []
    for df in streams:
        if "error" not in df.columns:
            df = df.withColumn("error", F.lit(None).cast("string"))
        aligned.append(df.select(*MERGED_COLUMNS))
    return reduce(lambda a, b: a.unionByName(b), aligned)
