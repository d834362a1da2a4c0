"""Readers of the landed tables, batch or streaming, with declared schemas.

No schema is ever inferred: every table has a declared schema and a file whose
columns or types differ from it is refused before any row is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from chainfeed.sources.footers import (
    FILES_PER_TASK,
    declared_columns,
    deviating_files,
    from_sound_file,
    tasks_can_open,
)
from chainfeed.spec import WireSpec, default_spec, layouts_from_rows, release_spec

MESSAGES_SCHEMA = StructType([
    StructField("source_id", StringType()),
    StructField("seq", LongType()),
    StructField("received_at", TimestampType()),
    StructField("topic", StringType()),
    StructField("version", LongType()),
    StructField("payload", BinaryType()),
])

FRAMES_SCHEMA = StructType([
    StructField("source_id", StringType()),
    StructField("seq", LongType()),
    StructField("received_at", TimestampType()),
    StructField("frame", BinaryType()),
])

OBSERVERS_SCHEMA = StructType([
    StructField("source_id", StringType()),
    StructField("chain", StringType()),
    StructField("shard_id", LongType()),
    StructField("host", StringType()),
    StructField("frame_format", StringType()),
    StructField("halt_on_error", BooleanType()),
    StructField("registered_at", TimestampType()),
])

LAYOUTS_SCHEMA = StructType([
    StructField("header_type", StringType()),
    StructField("message_name", StringType()),
    StructField("nonce_path", ArrayType(IntegerType())),
    StructField("prev_hash_path", ArrayType(IntegerType())),
    StructField("timestamp_path", ArrayType(IntegerType())),
])

COMMITS_SCHEMA = StructType([
    StructField("source_id", StringType()),
    StructField("batch_id", LongType()),
    StructField("first_seq", LongType()),
    StructField("last_seq", LongType()),
    StructField("committed_at", TimestampType()),
])

EXPORTS_SCHEMA = StructType([*MESSAGES_SCHEMA.fields, StructField("schema_id", StringType())])

RELEASES_SCHEMA = StructType([
    StructField("schema_id", StringType()),
    StructField("descriptor_set", BinaryType()),
    StructField("block_topic", StringType()),
    StructField("block_message", StringType()),
    *[StructField(name, ArrayType(IntegerType())) for name in (
        "block_data_path", "header_type_path", "header_bytes_path", "block_hash_path", "final_num_path")],
    StructField("header_types", ArrayType(LAYOUTS_SCHEMA)),
])

TABLES = {
    "node_messages": MESSAGES_SCHEMA,
    "ws_frames": FRAMES_SCHEMA,
    "observers": OBSERVERS_SCHEMA,
    "header_layouts": LAYOUTS_SCHEMA,
    "feed_commits": COMMITS_SCHEMA,
    "node_exports": EXPORTS_SCHEMA,
    "wire_schemas": RELEASES_SCHEMA,
}


class SchemaMismatch(ValueError):
    pass


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(spark: SparkSession, path: str, schema: StructType, **options) -> None:
    """Compare the columns of every file at ``path`` (footers only) with the declared ones.

    A folder without files has nothing to refuse.  The footers are read in
    tasks; on a file system that only Spark can open, they are read one by one.
    """
    files = spark.read.options(**options).schema(schema).parquet(path).inputFiles()
    if len(files) > 1 and tasks_can_open(files[0]):
        table = spark.createDataFrame([(f,) for f in files], "path string")
        bad = deviating_files(table.repartition(-(-len(files) // FILES_PER_TASK)), schema).first()
        if bad:
            raise SchemaMismatch(bad["problem"])
        return
    want = declared_columns(schema)
    for file in files:
        found = declared_columns(spark.read.parquet(file).schema)
        if found != want:
            raise SchemaMismatch(f"{file}: columns {found} differ from the declared {want}")


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_table(spark: SparkSession, path: str, schema: StructType, streaming: bool = False,
               check: bool = True, **options) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``.

    A stream watches a folder for new files; when ``path`` names a single file,
    the stream watches its folder for files of that name.  Files that land
    later are checked as they are read.
    """
    if check:
        check_schema(spark, path, schema, **{k: v for k, v in options.items() if k == "recursiveFileLookup"})
    reader = spark.readStream if streaming else spark.read
    if streaming and _is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        path = folder or "."
        options = {"pathGlobFilter": name, **options}
    for key, value in options.items():
        reader = reader.option(key, value)
    table = reader.schema(schema).parquet(path)
    if streaming and check and tasks_can_open(path):
        table = table.where(from_sound_file(F.col("_metadata.file_path"), schema))
    return table


def read_messages(spark: SparkSession, path: str, streaming: bool = False, **options) -> DataFrame:
    """Landed observer messages: source_id, seq, received_at, topic, version, payload."""
    return read_table(spark, path, MESSAGES_SCHEMA, streaming, **options)


def read_frames(spark: SparkSession, path: str, streaming: bool = False, **options) -> DataFrame:
    """Raw websocket frames that still carry their JSON or protobuf envelope."""
    return read_table(spark, path, FRAMES_SCHEMA, streaming, **options)


def read_observers(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, OBSERVERS_SCHEMA)


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """A progress log: its files may lie in folders of their own, one per batch."""
    return read_table(spark, path, COMMITS_SCHEMA, recursiveFileLookup="true")


def read_registry(spark: SparkSession, path: str, base: WireSpec | None = None) -> WireSpec:
    """The header registry as a validated ``WireSpec``.

    The registry has one row per header type; it is read on the driver and
    shipped inside the decoder.
    """
    rows = read_table(spark, path, LAYOUTS_SCHEMA).collect()
    bad = [r["header_type"] for r in rows if r["header_type"] is None or r["message_name"] is None]
    if bad:
        raise ValueError(f"{path}: registry rows without header type or message name")
    layouts = layouts_from_rows(rows)
    return (base or default_spec()).with_layouts(layouts)


def read_releases(spark: SparkSession, path: str) -> dict[str, WireSpec]:
    """The wire schema of each node release; one row per release, read where jobs are planned."""
    return {r["schema_id"]: release_spec(r) for r in read_table(spark, path, RELEASES_SCHEMA).collect()}


MESSAGE_KEY = ["source_id", "seq"]


def unique_messages(df: DataFrame) -> DataFrame:
    """One row per (source_id, seq): landing copies removed.

    Rows equal in (source_id, seq) are whole-row copies, so keeping any one of
    them is exact.  Deduplicating on the key rather than on every column lets
    Catalyst prune the columns no consumer reads before the shuffle, and the
    hash repartition on the key puts the whole aggregation after the exchange,
    so the rows are sorted once and never hashed map-side with their payload.
    The key includes seq, so a hot source spreads over all partitions.
    """
    return df.repartition(*MESSAGE_KEY).dropDuplicates(MESSAGE_KEY)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop whole-row copies of a narrow selection (for example a few message
    columns, or commit rows, whose copies are equal in every column).

    A hash ``distinct`` over the selected columns; it combines map-side, and
    its key is the whole row, so no source is hot.
    """
    return df.distinct()


def filter_block_topic(messages: DataFrame, spec: WireSpec) -> DataFrame:
    """Block messages: topic equal to the block topic, byte for byte."""
    return messages.where(F.col("topic") == F.lit(spec.block_topic))
