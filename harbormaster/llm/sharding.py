"""Moves documents between shards so that sizes fit new capacities and few bytes travel.

A minimum-cost flow from the old shards' sizes to the new capacities says how many bytes
each shard hands to each other one. What leaves a shard is cut off the front of a fixed order of
its documents, at document boundaries found by refining histograms. The first pass cuts an
order that mixes documents of all sizes; a second one, small documents first, evens out
what the size of whole documents left over.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harbormaster.llm.texts import read_documents
from harbormaster.settings import shared_root

SHARDS = 16
# A shard is numbered in blocks of about this many bytes, so no task sorts a whole shard.
BLOCK_BYTES = 32_000_000
# Bits of the order that one histogram resolves.
BIN_BITS = 12
ORDER_BITS = 48


def cheapest_flow(supply: list[int], demand: list[int], cost: list[list[int]]) -> list[list[int]]:
    """Amounts from each supply to each demand at the lowest total cost, by successive shortest paths.

    The totals must be equal. Works on shards, never on rows.
    """
    rows, columns = len(supply), len(demand)
    flow, left, want = [[0] * columns for _ in supply], supply[:], demand[:]
    while any(left):
        # Bellman-Ford over supplies 0..rows-1 and demands rows.., from every supply with stock.
        far = [0 if x else float("inf") for x in left] + [float("inf")] * columns
        back = [-1] * (rows + columns)
        changed = True
        while changed:
            changed = False
            for i in range(rows):
                for j in range(columns):
                    if far[i] + cost[i][j] < far[rows + j]:
                        far[rows + j], back[rows + j], changed = far[i] + cost[i][j], i, True
                    if flow[i][j] and far[rows + j] - cost[i][j] < far[i]:
                        far[i], back[i], changed = far[rows + j] - cost[i][j], rows + j, True
        at = min((rows + j for j in range(columns) if want[j]), key=far.__getitem__)
        path = [at]
        while back[path[-1]] >= 0:
            path.append(back[path[-1]])
        steps = list(zip(path[1:], path))
        amount = min([left[path[-1]], want[at - rows], *(flow[b][a - rows] for a, b in steps if a >= rows)])
        for a, b in steps:
            if a < rows:
                flow[a][b - rows] += amount
            else:
                flow[b][a - rows] -= amount
        left[path[-1]] -= amount
        want[at - rows] -= amount
    return flow


def even_capacities(total: int, shards: int) -> list[int]:
    return [total * (k + 1) // shards - total * k // shards for k in range(shards)]


@dataclass(frozen=True)
class Cut:
    """Documents of ``old`` placed before ``bound`` and after the cut before it move to ``new``."""

    old: int
    new: int
    bytes_before: int
    bound: int = 1 << ORDER_BITS


def plan_cuts(sizes: list[int], capacities: list[int]) -> list[Cut]:
    """Where to cut each shard's order of documents, leavers first; what stays needs no cut."""
    stay_free = [[int(i != j) for j in range(len(capacities))] for i in range(len(sizes))]
    cuts = []
    for old, given in enumerate(cheapest_flow(sizes, capacities, stay_free)):
        before = 0
        for new, amount in enumerate(given):
            if amount and new != old:
                before += amount
                cuts.append(Cut(old, new, before))
    return cuts


def place_cuts(rows: DataFrame, cuts: list[Cut]) -> list[Cut]:
    """Turn bytes into places in the order: each cut falls between two documents.

    Each round sums the sizes in 2^BIN_BITS bins of every cut's remaining range and keeps the
    bin it falls into, so no documents reach the driver. ``rows`` has shard, place and size.
    """
    low, before = [0] * len(cuts), [0] * len(cuts)
    for bits in range(ORDER_BITS - BIN_BITS, -1, -BIN_BITS):
        inside = [F.when((F.col("shard") == cut.old) & F.col("place").between(start, start + (1 << bits + BIN_BITS) - 1),
                         F.struct(F.lit(k).alias("cut"), F.shiftrightunsigned(F.col("place") - start, bits).alias("bin")))
                  for k, (cut, start) in enumerate(zip(cuts, low))]
        bins = rows.select("size", F.explode(F.array_compact(F.array(*inside))).alias("at"))
        found: dict[int, list] = {}
        for row in bins.groupBy("at").agg(F.sum("size").alias("size")).collect():
            found.setdefault(row["at"]["cut"], []).append((row["at"]["bin"], row["size"]))
        for k, cut in enumerate(cuts):
            here = -1
            for here, size in sorted(found.get(k, [])):
                if before[k] + size > cut.bytes_before:
                    break
                before[k] += size
            else:
                here += 1
            low[k] += here << bits
    return [Cut(cut.old, cut.new, cut.bytes_before, bound) for cut, bound in zip(cuts, low)]


def after_cuts(shard: Column, place: Column, cuts: list[Cut]) -> Column:
    """The shard of a document after the cuts: that of the first bound above its place, or its own."""
    if not cuts:
        return shard
    table: dict[int, list[Column]] = {}
    for cut in sorted(cuts, key=lambda cut: cut.bound):
        table.setdefault(cut.old, []).append(F.struct(F.lit(cut.bound).cast("long").alias("bound"), F.lit(cut.new).alias("new")))
    bounds = F.create_map(*(x for old, parts in table.items() for x in (F.lit(old), F.array(*parts))))
    return F.coalesce(F.get(F.filter(F.try_element_at(bounds, shard), lambda part: place < part["bound"]), F.lit(0))["new"], shard)


def reshard(docs: DataFrame, old: Column, shards: int = SHARDS, capacities: list[int] | None = None) -> DataFrame:
    """Columns doc_id, text, size, place, old and shard: every row put into one of ``shards`` shards.

    ``old`` is the present shard, from 0; ``capacities`` (equal shares if not given) must add up
    to the total size, bytes of the text plus 1 for each row. Repeated rows stay together.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    mixed = F.shiftrightunsigned(F.xxhash64("doc_id", "size"), 64 - ORDER_BITS)
    small_first = F.shiftleft(F.floor(F.log2("size")).cast("long"), ORDER_BITS - 6) + F.shiftrightunsigned("mixed", 6)
    rows = (docs.select("doc_id", "text", old.cast("int").alias("old"), size.alias("size"))
            .withColumn("mixed", mixed).withColumn("small_first", small_first).withColumn("shard", F.col("old")))
    now = rows.select("shard", "size", "mixed", "small_first").checkpoint()  # the passes need no texts
    for order in ("mixed", "small_first"):
        totals = {row.shard: row.total for row in now.groupBy("shard").agg(F.sum("size").alias("total")).collect()}
        sizes = [totals.get(k, 0) for k in range(max([shards - 1, *totals]) + 1)]
        wanted = capacities or even_capacities(sum(sizes), shards)
        cuts = place_cuts(now.select("shard", "size", F.col(order).alias("place")), plan_cuts(sizes, wanted))
        to = after_cuts(F.col("shard"), F.col(order), cuts)
        rows, now = rows.withColumn("shard", to), now.withColumn("shard", to).checkpoint()
    return rows.withColumnRenamed("mixed", "place").drop("small_first")


def write_shards(rows: DataFrame, path: str) -> DataFrame:
    """Write the documents of each shard to its own folder, numbered from 0 without gaps, and read them back.

    Shards that neither gave nor got a document are not rewritten: their rows are read where they are.
    """
    spark = rows.sparkSession
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    blocks = 1 + total // BLOCK_BYTES
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "place"), F.lit(blocks)).cast("int"))
    counts = rows.groupBy("shard", "block").agg(F.count("*").alias("rows"))
    ahead = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "block", F.coalesce(F.sum("rows").over(ahead), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "block").orderBy("place", "doc_id")
    numbered = (rows.withColumn("number", F.row_number().over(within)).join(starts, ["shard", "block"])
                .select("doc_id", "text", "shard", (F.col("start") + F.col("number") - 1).alias("slot")))
    moves = rows.select("old", "shard").distinct().collect()
    affected = {shard for move in moves if move.old != move.shard for shard in move}
    numbered.where(F.col("shard").isin(affected)).write.partitionBy("shard").parquet(path)
    written = spark.read.schema(numbered.schema).parquet(path) if affected else numbered.limit(0)
    untouched = {move.shard for move in moves} - affected
    return written.unionByName(numbered.where(F.col("shard").isin(*untouched))) if untouched else written


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into 16 shards of nearly equal bytes, starting from the files they lie in."""
    docs = read_documents(spark, data_dir)
    old = F.pmod(F.crc32(F.col("_metadata.file_name")), F.lit(SHARDS))
    written = write_shards(reshard(docs, old), f"{shared_root(spark)}/shards-{uuid.uuid4().hex}")
    return written.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        F.col("shard").cast("int"), F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))
