"""Table sinks: day-partitioned overwrites and keyed (upsert) tables on plain Parquet.

Parquet has no MERGE, so a keyed table is a folder of write batches,
``<path>/batch_id=N/``, each written whole with ``overwrite``: a retried batch
replaces its own folder and nothing else. Readers take the latest row per key
by an ordering column that comes from the data (a change-log position or an
event time), never from the batch number, so replaying old records cannot
overturn newer ones. ``compact`` folds all batches into a snapshot folder that
later reads start from.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import work_dir


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    Rerunning a day rewrites that day's folder with the same rows and leaves
    every other day alone.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )


def _matches(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders whose names match a pattern."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def partition_folders(spark: SparkSession, path: str, columns: list[str]) -> list[tuple[str, ...]]:
    """Values of the partition folders ``<column>=<value>/...`` under ``path``; only folder names are listed, no files."""
    found = _matches(spark, "/".join([path, *(f"{column}=*" for column in columns)]))
    parts = [name.split("/")[-len(columns) :] for name in found]
    return [tuple(part.split("=", 1)[1] for part in folder) for folder in parts]


def read_folders(spark: SparkSession, path: str, folders: list[str]) -> DataFrame | None:
    """Rows of some partition folders under ``path``, with their partition columns; None if they hold no file."""
    if not folders:
        return None
    try:
        return spark.read.option("basePath", path).parquet(*(f"{path}/{folder}" for folder in folders))
    except AnalysisException as err:  # batches without rows leave no file
        if err.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's shared work folder and read it back, so later steps never recompute it."""
    spark = df.sparkSession
    path = work_dir(spark, f"steps/{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def written_once(df: DataFrame, folder: str, part: str) -> DataFrame:
    """``df`` read back from a table partitioned by ``part``, which only the first call for ``folder`` writes.

    Filters on ``part`` open those partitions alone. Every write has a folder of
    its own and only finished ones are read, so a job that was lost half-way, or
    two at the same time, do no harm.
    """
    spark = df.sparkSession
    finished = sorted(_matches(spark, f"{folder}/*/_SUCCESS"))
    path = finished[0].rsplit("/", 1)[0] if finished else f"{folder}/{uuid.uuid4().hex}"
    if not finished:
        df.hint("rebalance", part).write.partitionBy(part).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


class PartTable:
    """Rows that are only ever added, in folders ``<part>=<value>/batch_id=N`` of plain Parquet.

    ``part`` is a column such as a day or a range of ids. Reads name the values
    they need, so neither their files nor the listing grows with the rest of
    the table. A batch that is written again replaces what it wrote before.
    """

    def __init__(self, path: str, part: str = "dt"):
        self.path, self.part = path.rstrip("/"), part

    def write(self, df: DataFrame, batch_id: int) -> None:
        overwrite_partitions(df.withColumn("batch_id", F.lit(int(batch_id))), self.path, [self.part, "batch_id"])

    def values(self, spark: SparkSession) -> set[str]:
        """Every value of the part column that has rows, as text."""
        return {value for value, _ in partition_folders(spark, self.path, [self.part, "batch_id"])}

    def read(
        self, spark: SparkSession, like: DataFrame, values: set[str] | None = None, after: int = -1, upto: int | None = None
    ) -> DataFrame:
        """Rows with the columns of ``like``: those of some ``values`` (default: all) from batches after one and up to another."""
        folders = [
            f"{self.part}={value}/batch_id={batch}"
            for value, batch in partition_folders(spark, self.path, [self.part, "batch_id"])
            if (values is None or value in values) and int(batch) > after and (upto is None or int(batch) <= upto)
        ]
        rows = read_folders(spark, self.path, folders)
        if rows is None:
            return spark.createDataFrame([], like.schema)
        return rows.select(*(F.col(field.name).cast(field.dataType) for field in like.schema))

    def next_batch_id(self, spark: SparkSession) -> int:
        return max((int(batch) for _, batch in partition_folders(spark, self.path, [self.part, "batch_id"])), default=-1) + 1


#: Numbers of ids in one block. Ids grow with time, so a batch of new rows touches few blocks.
ID_BLOCK = 100_000
#: Blocks that ids which are no numbers are spread over.
OTHER_BLOCKS = 64


def id_block(key: Column) -> Column:
    """The block of ids that a row is stored in: ids that follow each other share one."""
    number = F.floor(F.when(key.rlike(r"^\d{1,18}$"), key.try_cast("bigint")) / ID_BLOCK)
    return F.coalesce(number.cast("string"), F.concat(F.lit("x"), F.pmod(F.xxhash64(key), F.lit(OTHER_BLOCKS))))


def values_of(rows: DataFrame, column: str) -> set[str]:
    """The distinct values of a part column in the rows of one batch, as text."""
    return {str(row[0]) for row in rows.select(column).distinct().collect()}


def newest_rows(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key, the one with the largest order columns, found by a map-side combined max."""
    others = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("r")).select(*keys, "r.*")


class MovingTable:
    """Rows keyed by ``id`` and stored by a part that may change with a new version, such as an order's day.

    A row that was stored in another part before is marked there as moved, so
    each part can be read by itself. Earlier parts come from a small table by
    blocks of ids, of which a batch reads only the blocks it touches.
    """

    def __init__(self, path: str, part: str, order: list[str]):
        self.rows, self.places = PartTable(f"{path}/rows", part), PartTable(f"{path}/places", "id_block")
        self.part, self.order = part, order

    def write(self, new: DataFrame, batch_id: int) -> None:
        """Store one row per id; a version older than the stored one, delivered late, is left out."""
        spark, position = new.sparkSession, F.struct(*self.order)
        new = new.withColumns({"moved": F.lit(False), "id_block": id_block(F.col("id"))}).persist()
        place = ["id_block", "id", self.part, *self.order]
        known = self.places.read(spark, new.select(*place), values_of(new, "id_block"), upto=batch_id - 1)
        newest = known.groupBy("id").agg(F.max(position).alias("newest"))
        live = new.join(newest, "id", "left").filter(F.col("newest").isNull() | (position >= F.col("newest"))).drop("newest").persist()
        before = known.select("id", F.col(self.part).alias("old_part")).distinct()
        moved = live.join(before, "id").filter(F.col("old_part") != F.col(self.part))
        moved = moved.withColumns({self.part: F.col("old_part"), "moved": F.lit(True)}).drop("old_part")
        self.rows.write(live.unionByName(moved).drop("id_block"), batch_id)
        self.places.write(live.select(*place), batch_id)
        live.unpersist()
        new.unpersist()

    def read(self, spark: SparkSession, like: DataFrame, values: set[str] | None = None, upto: int | None = None) -> DataFrame:
        """The newest row per id, with the columns of ``like``, of some parts (default: all)."""
        rows = self.rows.read(spark, like.withColumn("moved", F.lit(False)), values, upto=upto)
        if values is not None:
            rows = rows.filter(F.col(self.part).cast("string").isin(values))
        return newest_rows(rows, [self.part, "id"], self.order).filter("NOT moved").select(*like.columns)


class KeyedTable:
    """A keyed table on Parquet: append batches idempotently, read the latest row per key.

    ``keys`` identify a row; ``order`` columns rank versions of a key (largest
    wins); ``partition_cols`` (such as a day) are kept inside every batch folder
    so day filters prune files in every batch.

    Batch folders are immutable once written, except that writing the same
    batch number again replaces it (a retried micro-batch writes the same rows).
    A job that rebuilds from its whole input appends a new batch; its rows equal
    the stored ones, so the table as read does not change.
    """

    def __init__(self, path: str, keys: list[str], order: list[str], partition_cols: list[str] | None = None):
        self.path = path.rstrip("/")
        self.keys = keys
        self.order = order
        self.partition_cols = partition_cols or []

    @property
    def batches(self) -> str:
        return f"{self.path}/batches"

    @property
    def snapshots(self) -> str:
        return f"{self.path}/snapshots"

    def batch_ids(self, spark: SparkSession) -> list[int]:
        return sorted(int(number) for (number,) in partition_folders(spark, self.batches, ["batch_id"]))

    def snapshot_upto(self, spark: SparkSession) -> int | None:
        ups = [int(number) for (number,) in partition_folders(spark, self.snapshots, ["upto"])]
        return max(ups, default=None)

    def _batches(self, spark: SparkSession, ids: list[int]) -> DataFrame | None:
        rows = read_folders(spark, self.batches, [f"batch_id={i}" for i in ids])
        return None if rows is None else rows.drop("batch_id")

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The rows of one batch; None if it has none."""
        return self._batches(spark, [batch_id])

    def next_batch_id(self, spark: SparkSession) -> int:
        known = self.batch_ids(spark)
        upto = self.snapshot_upto(spark)
        if upto is not None:
            known.append(upto)
        return max(known) + 1 if known else 0

    def write_batch(self, df: DataFrame, batch_id: int | None = None) -> int:
        """Write one batch and return its number; the same number again replaces that batch only.

        Without a number the batch is appended after every batch written so far.
        """
        if batch_id is None:
            batch_id = self.next_batch_id(df.sparkSession)
        writer = df.write.mode("overwrite")
        if self.partition_cols:
            writer = writer.partitionBy(*self.partition_cols)
        writer.parquet(f"{self.batches}/batch_id={int(batch_id)}")
        return int(batch_id)

    def write_batches(self, df: DataFrame, batch_col: str) -> None:
        """Write many batches in one pass, ``batch_col`` naming each row's batch; each batch folder is
        replaced whole, exactly as ``write_batch`` would."""
        writer = (
            df.withColumnRenamed(batch_col, "batch_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id", *self.partition_cols)
        )
        writer.parquet(self.batches)

    def versions(self, spark: SparkSession) -> DataFrame | None:
        """Every stored row: the newest snapshot plus the batches written after it. No other folder is listed."""
        upto = self.snapshot_upto(spark)
        later = self._batches(spark, [i for i in self.batch_ids(spark) if upto is None or i > upto])
        base = None if upto is None else read_folders(spark, self.snapshots, [f"upto={upto}"])
        if base is None or later is None:
            return later if base is None else base.drop("upto")
        return base.drop("upto").unionByName(later)

    def latest(self, spark: SparkSession, like: DataFrame | None = None) -> DataFrame | None:
        """One row per key: the version with the largest order columns. Exact copies collapse to one.

        A table without rows gives no rows with the columns of ``like``, or None without it.
        """
        rows = self.versions(spark)
        if rows is None:
            return None if like is None else spark.createDataFrame([], like.schema)
        return self._newest(rows)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return newest_rows(rows, self.keys, self.order)

    def upsert(
        self, df: DataFrame, ignore: list[str] | None = None, stored: DataFrame | None = None, batch_id: int | None = None
    ) -> None:
        """Append the newest row per key of ``df`` where it differs from the stored one.

        Columns in ``ignore``, such as a run number, do not count as a difference.
        A rerun on unchanged input stores no row again. A caller that knows which
        stored rows can share a key with ``df`` passes them as ``stored``.
        """
        fresh, stored = self._newest(df), self.latest(df.sparkSession) if stored is None else stored
        if stored is not None:
            compared = [c for c in fresh.columns if c not in (ignore or [])]
            held = stored.select(*[F.col(c).alias(f"held_{c}") for c in compared])
            same = [F.col(c).eqNullSafe(F.col(f"held_{c}")) for c in compared]
            fresh = fresh.join(held, same, "left_anti")
        self.write_batch(fresh, batch_id)

    def replace(self, df: DataFrame) -> None:
        """Make ``df``, one row per key, the whole table: a new snapshot hides every row stored before."""
        df.write.mode("overwrite").parquet(f"{self.snapshots}/upto={self.next_batch_id(df.sparkSession)}")

    def compact(self, spark: SparkSession, min_batches: int = 1) -> None:
        """Fold the table into a new snapshot holding one row per key; older folders stay readable.

        Nothing happens while fewer than ``min_batches`` batches were written
        since the last snapshot, so a job that runs often rewrites the table seldom.
        """
        upto = self.snapshot_upto(spark)
        recent = [i for i in self.batch_ids(spark) if upto is None or i > upto]
        if len(recent) >= min_batches:
            recent = [i for i in recent if self.batch(spark, i) is not None]
        if recent and len(recent) >= min_batches:
            self._write_snapshot(self.latest(spark), recent[-1])

    def history(self, spark: SparkSession) -> DataFrame | None:
        """Every row of every batch, those before the newest snapshot included."""
        return self._batches(spark, self.batch_ids(spark))

    def compact_history(self, spark: SparkSession) -> None:
        """Write the snapshot of the newest batch anew from all batches, for tables whose old batches are rewritten."""
        ids = self.batch_ids(spark)
        if ids:
            self._write_snapshot(self._newest(self.history(spark)), ids[-1])

    def _write_snapshot(self, rows: DataFrame, upto: int) -> None:
        writer = rows.write.mode("overwrite")
        if self.partition_cols:
            writer = writer.partitionBy(*self.partition_cols)
        writer.parquet(f"{self.snapshots}/upto={upto}")
