"""Raw feeds with declared schemas.

The feeds arrive as Parquet (or CSV) with text kept as delivered: day-first
dates are strings, ids in the call log are text and amounts carry '$' and
'-'.  Declared types are applied by column position, so a feed whose
header is spelt differently (``s to d``) or in another case still loads.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskware.functions.dates import parse_day
from deskware.session import cores

FEED_SCHEMAS: dict[str, str] = {
    "call_log": "src_seq long, broker string, date string, stock string, value string, "
    "iid long, month int, received_at timestamp",
    "brokers": "num long, name string, managerid long, bdate string",
    "stocks": "num long, name string, type string",
    "stock_spots": "num long, time string, value decimal(18,4)",
    "exchange_rates": "date string, s_to_d decimal(18,4), e_to_d decimal(18,4)",
    "past_investors": "num long, name string, email string, state string, cur string, "
    "phone string, annual_salary int",
    "new_investors": "src_seq long, investor_name string, email string, state string, "
    "income int, phone string",
    "investor_signups": "signup_id long, batch_id long, submitted_at timestamp, first_name string, "
    "last_name string, email string, state string, phone string, annual_salary int, curr_status string",
    "call_plan": "src_seq long, reason string, interest int, days_since_contact int",
}
# What a delivery consists of; the call plan is kept by the desk itself.
FEED_NAMES = tuple(name for name in FEED_SCHEMAS if name != "call_plan")

# The unique column of each feed that has one.
FEED_KEYS = {"call_log": "src_seq", "stocks": "num", "past_investors": "num", "new_investors": "src_seq",
             "investor_signups": "signup_id", "call_plan": "src_seq"}

# The day-text column of each feed that has one.
DAY_COLUMNS = {"call_log": "date", "brokers": "bdate", "stock_spots": "time", "exchange_rates": "date"}


def feed_schema(name: str) -> StructType:
    return StructType.fromDDL(FEED_SCHEMAS[name])


def apply_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns by position to the declared schema."""
    if len(df.columns) < len(schema.fields):
        raise ValueError(f"feed has {len(df.columns)} columns, schema declares {len(schema.fields)}")
    cols = [F.col(f"`{src}`").cast(fld.dataType).alias(fld.name) for src, fld in zip(df.columns, schema.fields)]
    return df.select(*cols)


def spread(df: DataFrame, by: str | None = None) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A feed delivered as one unsplittable file is read by a single task, and
    all per-row parsing before the first shuffle would run there.  Rows are
    hashed on ``by`` (a unique column spreads evenly) or on all columns.
    Feeds that already arrive in many files are left alone.
    """
    if df.isStreaming:
        return df
    slots = cores(df.sparkSession)
    try:
        splits = df.rdd.getNumPartitions()
    except Exception:  # no RDD view of the plan in this session
        return df
    if splits < slots:
        return df.repartition(slots, by) if by else df.repartition(slots, *df.columns)
    return df


def read_feed(spark: SparkSession, feeds_dir: str, name: str, spread_rows: bool = False) -> DataFrame:
    """Read one feed with its declared schema: ``<feeds_dir>/<name>.parquet``, or
    ``<feeds_dir>/<name>.csv`` when the feed is delivered as CSV.

    ``spread_rows`` spreads a feed that arrives as too few splits (see ``spread``).
    """
    root = feeds_dir.rstrip("/")
    try:
        df = apply_schema(spark.read.parquet(f"{root}/{name}.parquet"), feed_schema(name))
    except Exception as exc:  # no Parquet file: the feed may be delivered as CSV
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        df = read_csv_feed(spark, f"{root}/{name}.csv", name)
    return spread(df, FEED_KEYS.get(name)) if spread_rows else df


def read_feed_stream(spark: SparkSession, path: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read a feed as a stream of Parquet files arriving under ``path``.

    ``path`` may be a folder that receives new files or a single file.
    Files are taken oldest first, ``files_per_batch`` at a time.
    """
    reader = spark.readStream.schema(raw_schema(spark, path))
    if path.rstrip("/").endswith(".parquet"):
        # A single file: watch its folder for that file name only.
        path, file_name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", file_name)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return apply_schema(reader.parquet(path), feed_schema(name))


def raw_schema(spark: SparkSession, path: str) -> StructType:
    """The schema stored in the Parquet files at ``path`` (read from file footers only)."""
    return spark.read.parquet(path).schema


def read_csv_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one CSV feed as delivered: header line, comma separated, empty field = NULL.

    The call log and the new-investor feed have no position column in CSV
    form, so one is taken from the files: ids increase along each file and
    from file to file by name, which is all later key assignment needs.
    """
    schema = feed_schema(name)
    with_seq = name in ("call_log", "new_investors")
    fields = [f for f in schema.fields if not (with_seq and f.name == "src_seq")]
    csv_schema = StructType([type(f)(f.name, f.dataType, True) for f in fields])
    df = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("emptyValue", None)
        .option("nullValue", "")
        .schema(csv_schema)
        .csv(path)
    )
    if with_seq:
        # Spark reads large files first, so a row's place is its file's rank by name, then its block's
        # offset, then its number within the task, which are the low 33 bits of the generated id.
        plain = F.regexp_replace("_file", "^[a-z0-9]+:/+", "")
        files = spark.createDataFrame(
            [(f, i) for i, f in enumerate(sorted(df.inputFiles()))], "_file string, _rank long").withColumn("_file", plain)
        placed = df.select("*", F.regexp_replace("_metadata.file_path", "^[a-z0-9]+:/+", "").alias("_file"),
                           F.col("_metadata.file_block_start").alias("_start"),
                           F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_row"))
        df = placed.join(files, "_file", "left").withColumn(
            "src_seq", F.col("_rank") * F.lit(1 << 44) + F.col("_start") + F.col("_row")).drop(
            "_file", "_start", "_row", "_rank")
    return df.select(*[f.name for f in schema.fields if f.name in df.columns])


@dataclass
class Feeds:
    """The raw feeds of one delivery, read lazily from a folder of Parquet files."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in FEED_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_feed(self.spark, self.root, name)
        return self._cache[name]


def load_raw_feeds(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows read and unparseable day texts per feed.

    One row per feed: ``row_count`` counts every row kept, ``bad_days`` the
    rows whose day text is present but not a valid dd/MM/yyyy day (0 for
    feeds without a day column).
    """
    parts = []
    for name in FEED_NAMES:
        df = read_feed(spark, feeds_dir, name)
        day = DAY_COLUMNS.get(name)
        bad = (
            F.count_if(F.col(day).isNotNull() & parse_day(day).isNull())
            if day
            else F.lit(0).cast("bigint")
        )
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count"), bad.alias("bad_days")).select(
                F.lit(name).alias("feed"), "row_count", "bad_days"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
