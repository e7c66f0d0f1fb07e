"""Removal of deleted users' personal data from stored orders, sales and users.

These tables keep every partition as files that are written whole. A value that
is taken out is therefore in no file any more, unlike in tables that only add
newer versions of a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.json import field_text
from shoplens.operators import cdc, orders, sales, users
from shoplens.plans.jobs import _out
from shoplens.plans.sales import sale_rows_of
from shoplens.sources.sinks import KeyedTable, id_block, overwrite_partitions, partition_folders
from shoplens.sources.tables import read_table

ORDER_DATA = ["user_id", "consignee", "consignee_tel", "order_comment", "delivery_address"]
SALE_DATA = ["user_id", "user_gender", "user_age", "user_level"]
COLUMNS = ["id", *ORDER_DATA, "total_amount", "create_date", "erased"]


class ErasableTable:
    """One row per ``key`` in folders by ``part``; of several versions the one with the largest ``order`` columns stays.

    Rows of erased users lose their ``personal`` columns, or go altogether where ``personal`` is empty.
    """

    def __init__(self, path: str, key: str, part: str, order: list[str], user: str, personal: list[str]):
        self.path, self.key, self.part, self.order = path, key, part, order
        self.user, self.personal = user, personal

    def read(self, spark: SparkSession, like: DataFrame) -> DataFrame:
        """The stored rows, with the columns of ``like`` and ``erased``."""
        like = like.withColumn("erased", F.lit(False))
        if not partition_folders(spark, self.path, [self.part]):
            return spark.createDataFrame([], like.schema)
        return spark.read.schema(like.schema).parquet(self.path).filter(F.col(self.key).isNotNull()).select(*like.columns)

    def _erase(self, rows: DataFrame, gone: DataFrame) -> DataFrame:
        if not self.personal:
            return rows.join(gone.withColumnRenamed("id", self.user), self.user, "left_anti").select(*rows.columns)
        marked = rows.join(gone.select(F.col("id").alias("gone_id")), F.col(self.user) == F.col("gone_id"), "left")
        blank = {name: F.when(F.col("gone_id").isNull(), F.col(name)) for name in self.personal}
        return marked.withColumns(blank | {"erased": F.col("erased") | F.col("gone_id").isNotNull()}).select(*rows.columns)

    def load(self, new: DataFrame, gone: DataFrame) -> None:
        """Take in ``new`` rows and erase the users in ``gone``; only partitions that change are written."""
        spark, stored = new.sparkSession, self.read(new.sparkSession, new)
        both = stored.withColumn("is_new", F.lit(False)).unionByName(new.withColumns({"erased": F.lit(False), "is_new": F.lit(True)}))
        others = [name for name in stored.columns if name != self.key]
        newest = F.max_by(F.struct(*others), F.struct(*self.order, "is_new")).alias("row")
        wanted = self._erase(both, gone).groupBy(self.key).agg(newest).select(self.key, "row.*").select(*stored.columns).persist()

        # Parts are compared by the number of their rows and the sum of their hashes.
        row_hash = F.xxhash64(F.to_json(F.struct(*stored.columns))).cast("decimal(38,0)")
        summed = lambda table, name: table.groupBy(self.part).agg(F.struct(F.count("*"), F.sum(row_hash)).alias(name))
        differs = ~F.col("before").eqNullSafe(F.col("after"))
        changed = summed(stored, "before").join(summed(wanted, "after"), self.part, "full_outer").filter(differs).select(self.part).collect()
        if changed:
            # A row without a key makes sure that a part is written anew even if nothing else is left in it.
            parts = spark.createDataFrame(changed, stored.select(self.part).schema)
            fresh = wanted.filter(F.col(self.part).isin([row[0] for row in changed]))
            overwrite_partitions(fresh.unionByName(parts, allowMissingColumns=True).hint("rebalance", self.part), self.path, [self.part])
        wanted.unpersist()


def user_states(feed: DataFrame) -> DataFrame:
    """The last operation on every row of the user table: ``id, op`` and its place in the order of commits."""
    kept = cdc.of_table(feed, "user_info", ["INSERT", "UPDATE", "DELETE"]).select("execute_ts", "entry_id", "op", "rows")
    rows = cdc.elements(kept).select(field_text(F.col("obj"), "id").alias("id"), "op", "execute_ts", "entry_id", "pos")
    place = F.struct("execute_ts", "entry_id", "pos")
    last = rows.filter(F.length("id") > 0).groupBy("id").agg(F.max(F.struct(place.alias("place"), "op")).alias("last"))
    return last.select("id", "last.op", "last.place.*")


def user_erasure_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load orders, sales and users, without the personal data of users whose row was deleted; return the stored orders.

    Orders and sales keep their amounts and days, so no figure changes. Who was
    deleted is remembered by id: entries that the feed delivers again bring
    nothing back, while a user who is inserted again counts as a new one.
    """
    path = _out(spark, out, "user_erasure", root)
    feed = read_table(spark, root, "change_feed")
    states = KeyedTable(f"{path}/user_states", ["id"], ["execute_ts", "entry_id", "pos"])
    found = user_states(feed)
    states.upsert(found)
    gone = states.latest(spark, found).filter("op = 'DELETE'").select("id").persist()

    facts = orders.facts(orders.valid(feed), with_position=True)
    stored_orders = ErasableTable(f"{path}/orders", "id", "create_date", ["entry_id", "pos"], "user_id", ORDER_DATA)
    stored_orders.load(facts, gone)
    sold = sale_rows_of(feed).select(*sales.SALE_COLUMNS, "sale_ts")
    ErasableTable(f"{path}/sales", "order_detail_id", "dt", ["sale_ts"], "user_id", SALE_DATA).load(sold, gone)
    known = orders.latest_by_id(users.versions(feed).select(*users.USER_COLUMNS, "entry_id", "pos")).withColumn("block", id_block(F.col("id")))
    ErasableTable(f"{path}/users", "id", "block", ["entry_id", "pos"], "id", []).load(known, gone)
    gone.unpersist()
    return stored_orders.read(spark, facts).select(*COLUMNS)
