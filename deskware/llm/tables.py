"""Reading a corpus table and keeping an intermediate result in shared storage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

import deskware
from deskware.session import scratch_path

# A word is a run of characters other than space, tab, line breaks and other ASCII white space.
BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


# Python workers outlive their tasks.  By default the C library and Arrow keep freed blocks of up to
# 32 MB for later use, which adds up over several jobs; these settings return them at once.
WORKER_MEMORY = {
    "MALLOC_MMAP_THRESHOLD_": str(1 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(1 << 20),
    "ARROW_DEFAULT_MEMORY_POOL": "system",
}
# Rows go to Python workers in batches; a bound in bytes keeps a batch of long texts small.
BATCH_BYTES_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 8 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers import this package from where the session did, and bound the memory they hold.

    What the session has set for its workers stays as it is.
    """
    home = os.path.dirname(os.path.dirname(os.path.abspath(deskware.__file__)))
    for name, value in {"PYTHONPATH": home, **WORKER_MEMORY}.items():
        spark.sparkContext.environment.setdefault(name, value)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A corpus table, for jobs that may run Python workers."""
    prepare_workers(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once into the shared scratch folder and return the written table.

    What follows reads the same rows however often it is run or retried, and
    losing an executor never repeats the work before this point.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
