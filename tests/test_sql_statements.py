"""Jobs with a SQL statement of their result, compared with DuckDB over the same files."""

import datetime
import decimal
import os

import duckdb
import pytest

from chainfeed.plans import commits, messages

TABLES = ["node_messages", "ws_frames", "observers", "header_layouts", "feed_commits"]

CASES = [
    (messages.landed_messages_read, messages.LANDED_MESSAGES_SQL),
    (messages.block_topic_filter, messages.BLOCK_TOPIC_FILTER_SQL),
    (messages.topic_counts, messages.TOPIC_COUNTS_SQL),
    (messages.payload_size_stats, messages.PAYLOAD_SIZE_STATS_SQL),
    (messages.landed_duplicate_rows, messages.LANDED_DUPLICATE_ROWS_SQL),
    (messages.observer_registry_check, messages.OBSERVER_REGISTRY_CHECK_SQL),
    (commits.resume_points, commits.RESUME_POINTS_SQL),
    (commits.commit_range_check, commits.COMMIT_RANGE_CHECK_SQL),
    (commits.uncommitted_backlog, commits.UNCOMMITTED_BACKLOG_SQL),
]


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, sf, job, sql):
    d = os.path.join(data_root, sf)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    want = _rows(con.execute(sql).fetchall())
    got_df = job(spark, d)
    got = _rows([tuple(r) for r in got_df.collect()])
    assert got == want
