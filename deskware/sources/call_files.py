"""The call log from delimited text files, with every line that can't be read set aside.

A field that is no number where one belongs, or a line with too few or too
many fields, would otherwise load as NULLs without a trace.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskware.sources.feeds import feed_schema
from deskware.sources.tables import write_table

LINE = "line"
# Quotes inside a quoted text are doubled; an empty field is NULL.
OPTIONS = {"quote": '"', "escape": '"', "nullValue": "", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": LINE,
           "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"}


def load_call_files(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Load the call files at ``path`` into tables under ``out_dir`` and return the rejected records.

    The files have the columns of the call log in order and no header.  Texts
    with separators, quotes or line breaks are quoted, so a record may take
    several lines and each file is read by one task: deliver many files.
    ``calls`` gets the readable records.  ``rejected`` gets the others, whole,
    with a reason: ``fields`` for a wrong number of fields, ``number`` for a
    number column that holds other text, ``time`` for an unreadable time.
    """
    schema = feed_schema("call_log")
    # All columns are read whatever is selected, else fields would not be counted.
    parsed = spark.read.options(**OPTIONS, multiLine=True, columnPruning=False).schema(
        schema.add(LINE, "string", True)).csv(path)
    out = out_dir.rstrip("/")
    # One pass over the text writes both parts.
    write_table(parsed.withColumn("damaged", F.col(LINE).isNotNull()), f"{out}/records", partition_by="damaged")
    records = spark.read.schema(parsed.schema.add("damaged", "boolean")).parquet(f"{out}/records")
    write_table(records.where("NOT damaged").drop(LINE, "damaged"), f"{out}/calls")

    # As texts, all fields of a record with the right number of them can be read.
    names = [f.name for f in schema.fields if f.name != LINE]
    numbers = [f.name for f in schema.fields if f.dataType.typeName() in ("long", "integer")]
    as_texts = ", ".join(f"{n} string" for n in [*names, "_miscounted"])
    texts = records.where("damaged").select(LINE, F.from_csv(LINE, as_texts, OPTIONS | {"columnNameOfCorruptRecord": "_miscounted"}).alias("t"))
    no_number = reduce(lambda a, b: a | b, [F.col(f"t.{n}").isNotNull() & F.col(f"t.{n}").try_cast("bigint").isNull() for n in numbers])
    reason = F.when(F.col("t._miscounted").isNotNull(), "fields").when(no_number, "number").otherwise("time")
    rejected = texts.select(F.col("t.src_seq").try_cast("bigint").alias("src_seq"), reason.alias("reason"), LINE)
    return spark.read.parquet(write_table(rejected, f"{out}/rejected"))
