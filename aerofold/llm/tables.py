"""Read the text tables of a data folder, and keep intermediate tables in the shared work folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofold.session import new_work_dir

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once to the shared work folder and read back.

    Later steps then neither recompute them nor depend on an executor's disk,
    and Spark knows their size when it plans a join.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(uri: str) -> str:
    """The path under which a mounted shared folder is opened as a file."""
    path = uri.removeprefix("file:")
    return "/" + path.lstrip("/") if path != uri else uri


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's path in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold_of(doc_id: str, folds: int):
    """The fixed fold of a document for held-out evaluation, from the crc32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds
