"""Mixing sources to target weights by proportional-fair (Pfair) scheduling.

Each source is cut into blocks. With target weight ``w``, block ``i`` of a
source (counted from 0) may not start before slot ``floor(i / w)`` and must be
placed before slot ``ceil((i + 1) / w)``. Slots are filled one by one with the
released block whose deadline comes first. At every point of the mix each
source is then less than one block away from its target share.

Weights are whole numbers of parts. After as many slots as there are parts
every source has exactly its share, so the schedule starts anew: only one such
period is worked out, whatever the number of rows, and the slot of any block
follows from it.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from heapq import heappop, heappush
from math import gcd, lcm

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import read, store

#: Rows in a block.
BLOCK = 8
#: Slots worked out at once.
STRETCH = 500
#: Most parts in a period, and so most sources. Weights that need more are rounded to so many parts.
PARTS = 1 << 20
#: Parts in a period without given weights, if there are not more sources.
OWN_PARTS = 10_000
#: Without given weights, a source's weight is its row count to this power: below 1, small sources come up more often than their size says.
TEMPERATURE = 0.7


def _rounded(weights: dict[str, Fraction | float], parts: int) -> dict[str, int]:
    """``weights`` in about ``parts`` parts, at least one each."""
    total = sum(weights.values())
    return {source: max(1, round(weight * parts / total)) for source, weight in weights.items()}


def whole_parts(weights: dict[str, float]) -> dict[str, int]:
    """The weights as whole numbers in the same proportions."""
    exact = {source: Fraction(str(weight)) for source, weight in weights.items()}
    if min(exact.values()) <= 0:
        raise ValueError("weights must be above 0")
    common = lcm(*(weight.denominator for weight in exact.values()))
    parts = {source: int(weight * common) for source, weight in exact.items()}
    shared = gcd(*parts.values())
    return {source: part // shared for source, part in parts.items()} if sum(parts.values()) <= PARTS * shared else _rounded(exact, PARTS)


def stretches(parts: list[int], end: int) -> Iterator[tuple[int, list[int]]]:
    """Every ``STRETCH``-th slot before ``end``, with the number of blocks of each source placed before it."""
    total, placed = sum(parts), [0] * len(parts)
    waiting, ready = [(0, s) for s in range(len(parts))], []
    for slot in range(end):
        if slot % STRETCH == 0:
            yield slot, list(placed)
        while waiting and waiting[0][0] <= slot:
            s = heappop(waiting)[1]
            heappush(ready, (-(-(placed[s] + 1) * total // parts[s]), s))
        s = heappop(ready)[1]
        placed[s] += 1
        heappush(waiting, (placed[s] * total // parts[s], s))


_SCHEDULE = """
aggregate(
  sequence(start, least(start + {stretch}, {end}) - 1),
  named_struct(
    'placed', placed,
    'slots', cast(array() as array<struct<deadline: bigint, nth: int, nth_block: bigint, release: bigint, slot: bigint>>)),
  (state, slot) -> transform(
    array(array_min(transform(parts, (p, i) ->
      if(state.placed[i] * {total} div p <= slot,
         named_struct('deadline', ((state.placed[i] + 1) * {total} + p - 1) div p, 'nth', i, 'nth_block', state.placed[i],
                      'release', state.placed[i] * {total} div p, 'slot', slot),
         null)))),
    next -> named_struct(
      'placed', transform(state.placed, (n, i) -> n + if(i = next.nth, 1L, 0L)),
      'slots', concat(state.slots, array(next))))[0]
).slots
"""


def period_slots(spark: SparkSession, parts: dict[str, int]) -> DataFrame:
    """The slot of every block in one period, ``slot_source, nth_block, slot, release, deadline``; one row per part."""
    names, shares = list(parts), list(parts.values())
    total = sum(shares)
    starts, placed = zip(*stretches(shares, total)) if total else ((), ())
    longs = pa.list_(pa.int64())
    table = pa.table({
        "start": pa.array(starts, pa.int64()), "placed": pa.array(placed, longs), "parts": pa.array([shares] * len(starts), longs),
        "names": pa.array([names] * len(starts), pa.list_(pa.string())),
    })
    expr = F.expr(_SCHEDULE.format(stretch=STRETCH, end=f"{total}L", total=f"{total}L"))
    slots = spark.createDataFrame(table).select("names", F.explode(expr).alias("s"))
    return slots.selectExpr("names[s.nth] slot_source", "s.nth_block", "s.slot", "s.release", "s.deadline")


def mix(docs: DataFrame, weights: dict[str, float] | None = None, source_col: str = "source", block: int = BLOCK) -> DataFrame:
    """``docs`` with its place in the mix: ``mix`` is a struct of ``slot, place`` (order by both), ``block, release, deadline, weight``.

    ``weights`` gives the target weight of each source, above 0; a source it leaves out
    gets the smallest weight, so no row is lost. Without ``weights`` they follow
    ``TEMPERATURE``. A null source counts as the source ''. Within a source,
    rows come in the order of a hash of their id, rows of one id in that of a
    hash of the row. Once a source has run out, its slots stay empty and the
    others keep their proportions. A column ``mix`` of ``docs`` is replaced.

    Whole rows are shuffled once, to about their place in the mix: each
    partition holds a stretch of it, in order, and neighbours overlap by little.
    """
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.drop("mix")
    hashed = [F.col("row")[f.name] for f in docs.schema if f.dataType.typeName() not in ("map", "variant")]
    order = F.xxhash64(F.lit(1), F.col("row.doc_id"))
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"))
    dealt = rows.withColumn("order", order).withColumn("bucket", F.pmod("order", F.lit(buckets)).cast("int"))

    counts = store(dealt.groupBy("source", "bucket").agg(F.count("*").alias("n")), "mix-counts")
    held = counts.groupBy("source").agg(F.sum("n").alias("n")).orderBy("source").limit(PARTS + 1)
    sizes = {row.source: row.n for row in held.collect()}
    if len(sizes) > PARTS:
        raise ValueError(f"at most {PARTS} sources can be mixed")
    if not sizes:
        parts = {}
    elif weights:
        given = whole_parts(weights)
        parts = {name: given.get(name, min(given.values())) for name in sizes}
    else:
        parts = _rounded({name: n**TEMPERATURE for name, n in sizes.items()}, OWN_PARTS)
    total = sum(parts.values())

    # Both tables are stored, so that their sizes are known: Spark broadcasts small ones only.
    slots = store(period_slots(spark, parts), "mix-slots")
    shares = slots.groupBy(F.col("slot_source").alias("source")).agg(F.count("*").alias("parts"))
    earlier = F.sum("n").over(Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    before = counts.withColumn("before", F.coalesce(earlier, F.lit(0))).join(shares, "source")
    near = F.expr(f"cast(before div {block} * cast({total} as decimal(20)) / parts as bigint)")
    starts = store(before.select("source", "bucket", "before", "parts", near.alias("near")), "mix-starts")

    moved = dealt.withColumn("tie", F.xxhash64(*hashed)).join(starts, ["source", "bucket"]).repartitionByRange("near")
    within = Window.partitionBy("near", "source", "bucket").orderBy("order", "tie")
    nth = F.col("before") + F.row_number().over(within) - 1
    numbered = moved.withColumn("nth", nth).withColumn("own", F.floor(F.col("nth") / block)).withColumn("in_period", F.col("own") % F.col("parts"))
    placed = numbered.join(slots, (F.col("source") == F.col("slot_source")) & (F.col("in_period") == F.col("nth_block")))
    passed = F.expr(f"own div parts * {total}L")
    return placed.select(
        "row.*",
        F.struct(
            (passed + F.col("slot")).alias("slot"),
            (F.col("nth") % block).cast("int").alias("place"),
            F.col("own").alias("block"),
            (passed + F.col("release")).alias("release"),
            (passed + F.col("deadline")).alias("deadline"),
            (F.col("parts") / F.lit(float(total))).alias("weight"),
        ).alias("mix"),
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix of all sources: read in order of ``slot, place``."""
    return mix(read(spark, folder, "documents").select("doc_id", "source")).select("doc_id", "source", "mix.*")


def in_mix_order(docs: DataFrame, keep_mix: bool = False) -> DataFrame:
    """All rows of ``docs``, with their own columns, laid out so that each file holds a stretch of the mix in order.

    Stretches of neighbouring files overlap a little, and Spark may read files
    in another order. With ``keep_mix`` the rows also have the column ``mix``
    (see ``mix``; it replaces one of ``docs``), by which the exact order can be
    restored.
    """
    own = "mix" in docs.columns and not keep_mix
    ordered = mix(docs.withColumnRenamed("mix", "__mix") if own else docs).sortWithinPartitions("mix.slot", "mix.place")
    return ordered if keep_mix else ordered.drop("mix").withColumnRenamed("__mix", "mix")
