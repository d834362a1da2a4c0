"""The columns that Parquet files hold, read from their footers in tasks.

Spark reads a column that a file lacks as NULLs, and looks at the schema of a
single file unless it is told to merge them all, which hides a missing column
too.  Jobs that must refuse such a file compare every footer instead.
"""

from __future__ import annotations

from urllib.parse import urlsplit

import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

# File systems that tasks can open by themselves, with the name Arrow has for them.
SCHEMES = {"": "file", "file": "file", "hdfs": "hdfs", "viewfs": "viewfs", "s3": "s3", "s3a": "s3", "gs": "gs",
           "abfs": "abfs", "abfss": "abfss"}

# Footers that one task reads.
FILES_PER_TASK = 200


def declared_columns(schema: StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def tasks_can_open(path: str) -> bool:
    return urlsplit(path).scheme in SCHEMES


def file_columns(uri: str) -> dict[str, str]:
    """Name and Spark type of each column of one file."""
    scheme, colon, rest = uri.partition(":")
    system, path = fs.FileSystem.from_uri(f"{SCHEMES[scheme]}:{rest}" if colon else uri)
    with system.open_input_file(path) as source:
        schema = pq.ParquetFile(source).schema
    found = {f.name: from_arrow_type(f.type, prefer_timestamp_ntz=True).simpleString()
             for f in schema.to_arrow_schema()}
    # The older timestamp encoding has no time zone mark, but always means UTC.
    found.update({c.name: "timestamp" for c in map(schema.column, range(len(schema)))
                  if c.physical_type == "INT96" and c.name in found})
    return found


def difference(uri: str, want: dict[str, str]) -> str | None:
    """What is wrong with a file's columns, or None."""
    found = file_columns(uri)
    return None if found == want else f"{uri}: columns {found} differ from the declared {want}"


def deviating_files(files: DataFrame, schema: StructType) -> DataFrame:
    """A ``problem`` for each file of ``files`` (path) whose columns differ from ``schema``."""
    want = declared_columns(schema)

    def compare(batches):
        for batch in batches:
            yield pd.DataFrame({"problem": [p for p in (difference(uri, want) for uri in batch["path"]) if p]},
                               dtype="object")

    return files.mapInPandas(compare, "problem string")


def from_sound_file(path: Column, schema: StructType) -> Column:
    """True for rows of files with the declared columns; a row of any other file fails the query."""
    want = declared_columns(schema)

    @F.pandas_udf("boolean")
    def check(paths: pd.Series) -> pd.Series:
        for uri in paths.unique():
            problem = difference(uri, want)
            if problem:
                raise ValueError(f"SchemaMismatch: {problem}")
        return pd.Series(True, index=paths.index)

    # Not deterministic to Spark, so that no filter on a missing column drops the rows first.
    return check.asNondeterministic()(path)
