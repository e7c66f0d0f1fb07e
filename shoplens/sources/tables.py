"""Fixed-schema readers of the raw input tables.

A folder holds one Parquet dataset per table (``<root>/<name>.parquet``). The
schemas are declared, never inferred, so a stray file cannot change a job's
types, and a streaming read of the same folder gets the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.session import ensure_utc

APP_LOGS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("collector", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

CHANGE_FEED = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("log_file", T.StringType()),
        T.StructField("log_pos", T.LongType()),
        T.StructField("execute_ts", T.TimestampType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("database", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("entry_type", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("rows", T.ArrayType(T.StringType())),
    ]
)

SEARCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("dt", T.StringType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("startpage", T.IntegerType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("client", T.StringType()),
    ]
)

PROVINCES = T.StructType(
    [
        T.StructField("province_id", T.LongType()),
        T.StructField("province_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("iso_code", T.StringType()),
    ]
)

SCHEMAS = {
    "app_logs": APP_LOGS,
    "change_feed": CHANGE_FEED,
    "search_requests": SEARCH_REQUESTS,
    "provinces": PROVINCES,
}


def table_path(root: str, name: str) -> str:
    """Path of a raw table in a folder: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


#: Column each raw table is spread on when a session asks for it.
SPREAD_KEYS = {"app_logs": "seq", "change_feed": "entry_id", "search_requests": "request_id"}
#: Session setting: "true" spreads every batch read over the cluster before its rows are parsed.
SPREAD = "shoplens.read.spread"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one raw table with its declared schema.

    Tables stored as a few very large row groups are parsed by as few tasks.
    Set ``shoplens.read.spread`` to ``true`` for those: their raw rows are then
    hash-partitioned on the table's key first. By default nothing is shuffled.
    """
    ensure_utc(spark)
    table = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    wanted = name in SPREAD_KEYS and spark.conf.get(SPREAD, "false") == "true"
    return table.repartition(SPREAD_KEYS[name]) if wanted else table


def table_state(spark: SparkSession, root: str, name: str) -> str:
    """Text that changes when files of a raw table are added, removed or written anew; no file list reaches the driver."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    held = files.getContentSummary(path)
    return f"{files.getFileStatus(path).getModificationTime()}-{held.getFileCount()}-{held.getLength()}"


def no_rows(spark: SparkSession, name: str) -> DataFrame:
    """A raw table without rows, from which operators derive the columns of their results."""
    return spark.createDataFrame([], SCHEMAS[name])


def stream_table(
    spark: SparkSession, folder: str | DataFrame, name: str, glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming read of one raw table from a landing folder of Parquet files.

    By default the stream takes the file ``<name>.parquet`` of the folder; pass
    ``glob`` (for example ``"*.parquet"``) for a folder where new files keep
    arriving. Files are taken oldest first, and ``files_per_batch`` bounds each
    micro-batch so a backlog is worked off in steps instead of one huge batch.

    Any other stream, such as decoded messages of a topic, can be given in place
    of the folder; it must have the declared columns.
    """
    ensure_utc(spark)
    if isinstance(folder, DataFrame):
        return folder.select(*(F.col(field.name).cast(field.dataType) for field in SCHEMAS[name]))
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", glob or f"{name}.parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def spread_stream(df: DataFrame, name: str) -> DataFrame:
    """Hash-partition each micro-batch of a raw stream on the table's key.

    A landing folder of a few large files yields micro-batches of a few
    partitions, and the JSON parse and window expansion after it would run in
    that many tasks. Streams whose per-row work is heavy spread their raw rows
    first; the shuffle moves the narrow raw rows once per micro-batch.
    """
    return df.repartition(SPREAD_KEYS[name])
