"""Reading the corpus tables.

Every job reads its inputs from a folder holding one Parquet dataset per table
(``<data_dir>/<name>.parquet``). Batch jobs use :func:`read_table`; streaming
jobs use :func:`stream_table`, which serves the same table through the file
stream source so that new files dropped beside it arrive as new micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanflow.sources.store import is_folder

IMAGE_FILES = "image_files"
FOLDER_ENTRIES = "folder_entries"
MESSAGES = "messages"
LIVE_MESSAGES = "live_messages"
PREDICTION_LOG = "prediction_log"
EMBEDDINGS = "embeddings"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one table.

    A table stored as a folder of part files is watched itself. For a table of
    one file the data folder is watched, and file names are filtered to the
    table's own, because the file stream source only accepts folders. The schema is
    taken from the files present now, as a streaming source needs it up front.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(data_dir)
