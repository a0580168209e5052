"""Read landed and stored tables with their declared schemas.

A data folder holds one Parquet dataset per table (``<dir>/<name>.parquet``,
a file or a folder of files). Reading with the declared schema means a
missing column or a drifted type fails at scan time instead of deep inside a
job, and the scan never has to infer anything.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from candela.schemas import BAR_FEED, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table; filters and projections applied later are pushed into this scan."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None,
                     file_glob: str | None = None) -> DataFrame:
    """Landed provider responses as a stream of new Parquet files in ``landing_dir``.

    The schema is declared, so the stream starts without sampling files and
    new files with extra columns cannot change it. ``file_glob`` restricts the
    stream to matching entries of the folder, files or folders of part files
    (e.g. ``bar_feed*.parquet`` in a folder that also holds other tables).
    """
    reader = spark.readStream.schema(BAR_FEED).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(os.path.join(landing_dir, file_glob) if file_glob else landing_dir)
