"""Balanced shards through a fixed number of virtual slots.

Every record hashes to one of a few thousand slots, and that never changes. A
small map says which shard holds each slot. The map is versioned: to
rebalance, or to add a shard, the bytes per slot are summed and a new version
of the map is written that moves hardly more bytes than it must. Only the
records of moved slots change their shard.

Everything is built from Spark's own expressions; the map has one row per
slot, whatever the number of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096
MAP_SCHEMA = "version int, slot int, shard int, bytes bigint"


def virtual_slot(*keys: str | Column, slots: int = SLOTS) -> Column:
    """The slot of a record, from a hash of its keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def new_map(spark: SparkSession, path: str, shards: int, slots: int = SLOTS) -> None:
    """Write version 0 of a slot map at ``path``: slots dealt to shards in turn, no bytes known yet."""
    first = spark.range(slots).select(
        F.lit(0).alias("version"),
        F.col("id").cast("int").alias("slot"),
        (F.col("id") % shards).cast("int").alias("shard"),
        F.lit(0).cast("bigint").alias("bytes"),
    )
    first.coalesce(1).write.parquet(path)


def read_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """``slot`` and ``shard`` of one version of the map, the latest by default."""
    versions = spark.read.schema(MAP_SCHEMA).parquet(path)
    if version is None:
        version = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == version)


def rebalance(records: DataFrame, path: str, shards: int) -> None:
    """Append a version of the map at ``path`` that gives ``shards`` shards near-equal bytes.

    ``records`` has ``slot`` and ``size``; a NULL size counts nothing. Slots are taken from the largest
    down. A slot stays where it is while its shard has room below the mean;
    otherwise it goes to the shard with the fewest bytes so far.
    """
    spark = records.sparkSession
    current = read_map(spark, path).select("version", "slot", "shard")
    sizes = records.groupBy("slot").agg(F.sum("size").alias("bytes"))
    held = current.join(sizes, "slot", "left").select("version", "slot", "shard", F.coalesce("bytes", F.lit(0)).alias("bytes"))
    # One row per slot, so the whole map fits in one value.
    whole = held.agg(
        F.max("version").alias("version"),
        (F.sum("bytes") / shards).alias("mean"),
        F.array_sort(F.collect_list(F.struct((-F.col("bytes")).alias("less"), "slot", "shard"))).alias("slots"),
    )
    empty = F.array_repeat(F.lit(0).cast("bigint"), shards)
    moved = F.array().cast("array<struct<slot:int,shard:int,bytes:bigint>>")

    def place(had: Column, slot: Column) -> Column:
        size = -slot["less"]
        stays = (slot["shard"] < shards) & (F.coalesce(F.get(had["loads"], slot["shard"]), F.lit(0)) + size <= F.col("mean"))
        lightest = (F.array_position(had["loads"], F.array_min(had["loads"])) - 1).cast("int")
        target = F.when(stays, slot["shard"]).otherwise(lightest)
        return F.struct(
            F.transform(had["loads"], lambda load, i: load + F.when(i == target, size).otherwise(0)).alias("loads"),
            F.concat(
                had["slots"], F.array(F.struct(slot["slot"].alias("slot"), target.alias("shard"), size.alias("bytes")))
            ).alias("slots"),
        )

    placed = F.aggregate("slots", F.struct(empty.alias("loads"), moved.alias("slots")), place, lambda had: had["slots"])
    edited = whole.select((F.col("version") + 1).alias("version"), F.explode(placed).alias("held"))
    edited.select("version", "held.*").write.mode("append").parquet(path)


def assign(records: DataFrame, slot_map: DataFrame, *order: str) -> DataFrame:
    """``records`` with their ``shard`` and ``position``, which counts a shard's records from 0 without gaps.

    ``records`` has ``slot``. Positions follow the slots and, inside a slot,
    the columns ``order``. No task sees more than one slot's records: a
    slot's first position comes from the record counts of the slots before it.
    Repeated rows get positions of their own, and an empty table gives an
    empty one. Columns named ``shard`` or ``position`` are not allowed.
    """
    held = slot_map.select("slot", "shard")
    counts = records.groupBy("slot").agg(F.count(F.lit(1)).alias("count")).join(held, "slot")
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("slot", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    inside = F.row_number().over(Window.partitionBy("slot").orderBy(*order)) - 1
    return (
        records.withColumn("__inside", inside)
        .join(F.broadcast(starts), "slot")
        .withColumn("position", F.col("__start") + F.col("__inside"))
        .drop("__start", "__inside")
    )
