"""Sharding by fixed virtual slots.

A record's hash decides its slot, once and for all; a small versioned map assigns
slots to shards. Rebalancing edits the map: slots move from the fullest shards to
the emptiest ones, so only the records of those slots have to move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilens.storage import StepTables, fresh_dir

SLOTS = 8192
#: Bytes that a record takes besides its text.
RECORD_BYTES = 8


def slotted(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """``doc``, ``size``, ``text_crc32`` and the virtual ``slot`` of each record.

    The slot comes from id and text, so rows that share an id still spread.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("doc"),
        (F.octet_length(text).cast("long") + RECORD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(id_col, text_col), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def rebalanced(shard_of: dict[int, int], loads: dict[int, int], shards: int) -> dict[int, int]:
    """An edited slot map under which the shards' loads are nearly equal.

    The largest slots of overfull shards move first; a slot moves only where it
    brings its old and new shard closer together, so the loads end up no further
    apart than the smallest slot of the fullest shard.
    """
    own: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    total = [0] * shards
    for slot, shard in shard_of.items():
        own[shard].append((loads.get(slot, 0), slot))
        total[shard] += loads.get(slot, 0)
    for slots in own:
        slots.sort()
    out = dict(shard_of)
    while True:
        full, empty = max(range(shards), key=total.__getitem__), min(range(shards), key=total.__getitem__)
        gap = total[full] - total[empty]
        fitting = [x for x in own[full] if 0 < x[0] < gap]
        if not fitting:
            return out
        load, slot = min(fitting, key=lambda x: (abs(2 * x[0] - gap), x[1]))
        own[full].remove((load, slot))
        own[empty].append((load, slot))
        total[full] -= load
        total[empty] += load
        out[slot] = empty


class SlotMap:
    """The versions of a slot map, each stored as ``version=N`` under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/version={version}")

    def write(self, version: int, shard_of: dict[int, int]) -> None:
        rows = self.spark.createDataFrame(sorted(shard_of.items()), "virtual_slot int, shard int")
        rows.coalesce(1).write.parquet(f"{self.root}/version={version}")


def sharded(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS
) -> DataFrame:
    """Each record's ``shard``, with shards of nearly equal bytes, and its place there.

    Columns: the id, ``size``, ``text_crc32``, ``shard``, ``slot`` (the record's
    number in its shard, without gaps from 0), ``virtual_slot`` and ``map_version``.
    Null texts take the bytes of the record alone; null ids and repeated rows are
    placed like others, and rows that repeat id and text share a virtual slot.
    """
    spark = docs.sparkSession
    steps = StepTables(spark, "sharding")
    rows = steps.put(slotted(docs, id_col, text_col, slots))
    # One row per slot: their number is fixed, whatever the number of records.
    slot_loads = steps.put(
        rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    )
    loads = {r["virtual_slot"]: r["bytes"] for r in slot_loads.collect()}
    maps = SlotMap(spark, fresh_dir(spark, "slot-map"))
    first = {slot: slot % shards for slot in range(slots)}
    maps.write(1, first)
    maps.write(2, rebalanced(first, loads, shards))
    before = F.sum("rows").over(
        Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = slot_loads.join(F.broadcast(maps.read(2)), "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(before, F.lit(0)).alias("before")
    )
    number = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc", "text_crc32", "size"))
    return (
        rows.withColumn("number", number)
        .join(F.broadcast(placed), "virtual_slot")
        .select(
            F.col("doc").alias(id_col),
            "size",
            "text_crc32",
            "shard",
            (F.col("before") + F.col("number") - 1).alias("slot"),
            "virtual_slot",
            F.lit(2).alias("map_version"),
        )
    )
