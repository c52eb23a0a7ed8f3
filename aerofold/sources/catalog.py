"""Read the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:
the raw feed ``flight_messages``, the stored table ``flights_base``, the
hand-entered ``flight_inserts`` and the operator log ``flight_key_requests``.
Reads are lazy; column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aerofold.schema import INSERT_SCHEMA, KEY_REQUEST_SCHEMA, MESSAGE_SCHEMA, TABLE_SCHEMA

MESSAGES = "flight_messages"
BASE = "flights_base"
INSERTS = "flight_inserts"
KEY_REQUESTS = "flight_key_requests"
SQL_COPY = "sql_flights"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


# Known schemas: reading with them skips schema inference from file footers.
SCHEMAS = {MESSAGES: MESSAGE_SCHEMA, BASE: TABLE_SCHEMA, INSERTS: INSERT_SCHEMA, KEY_REQUESTS: KEY_REQUEST_SCHEMA,
           SQL_COPY: TABLE_SCHEMA}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(_nullable(SCHEMAS[name]))
    return reader.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A feed written as one large row group is read by a single task, which
    then parses every body alone.  Such a scan is redistributed round-robin
    before parsing; a scan of a large feed (many files and row groups) has
    more partitions than cores and is left as it is, so no shuffle is added.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as it is.
        return df
    return df.repartition(cores) if partitions < cores else df


def messages(spark: SparkSession, data_dir: str, balance: bool = True) -> DataFrame:
    """The raw feed: seq, msg_key, msg_value, ingested_at."""
    df = read_table(spark, data_dir, MESSAGES)
    return spread(df) if balance else df


def base_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored flight table before the feed (17 columns)."""
    return read_table(spark, data_dir, BASE)


def inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INSERTS)


def key_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, KEY_REQUESTS)
