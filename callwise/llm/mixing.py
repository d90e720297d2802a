"""Mixing of sources to target weights by proportionate-fair scheduling.

Each source is cut into blocks of documents. Block ``j`` of a source with weight ``w`` may
not come before slot ``floor(j / w)`` and must come before slot ``ceil((j + 1) / w)``; the
released block with the earliest deadline goes first. At every point of the stream each
source then is less than one block away from its share.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from callwise.sources.tables import read_table

BLOCK_ROWS = 16
PARTS = 1000


def period(parts: dict[str, int], blocks: dict[str, int] | None = None) -> list[str]:
    """The sources of the slots of one period, in which a source with ``parts`` p gets p slots.

    With ``blocks`` it ends early, when the next slot's source has no block left."""
    total = sum(parts.values())
    waiting = [(0, -(-total // p), name, 0) for name, p in sorted(parts.items())]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    out = []
    for slot in range(total):
        while waiting and waiting[0][0] <= slot:
            _, deadline, name, j = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, name, j))
        _, name, j = heapq.heappop(ready)
        if blocks is not None and j >= blocks[name]:
            break
        out.append(name)
        if j + 1 < parts[name]:
            heapq.heappush(waiting, ((j + 1) * total // parts[name], -(-(j + 2) * total // parts[name]), name, j + 1))
    return out


def schedule(blocks: dict[str, int], parts: dict[str, int]) -> list[tuple]:
    """Rows (source, first, last, step, place, start, length, offset) that give every block its slot.

    A row covers the blocks ``first <= b < last`` with ``(b - first) % step == place``; such a block has slot
    ``start + (b - first) // step * length + offset``. Periods repeat until a source runs out; the others
    then share its slots by their weights. The size depends on weights and sources, not on the blocks."""
    left = {s: n for s, n in blocks.items() if n}
    done = dict.fromkeys(left, 0)
    rows, slot = [], 0
    while left:
        live = {s: parts[s] for s in left}
        times = min(left[s] // p for s, p in live.items())
        for repeat, order in ((times, period(live) if times else []), (1, None)):
            if order is None:
                order = period(live, left)
            seen: dict[str, list[int]] = {}
            for offset, s in enumerate(order):
                seen.setdefault(s, []).append(offset)
            for s, offsets in seen.items():
                n = len(offsets) * repeat
                rows += [(s, done[s], done[s] + n, len(offsets), i, slot, len(order), at) for i, at in enumerate(offsets)]
                done[s] += n
                left[s] -= n
            slot += len(order) * repeat
            left = {s: n for s, n in left.items() if n}
            if len(left) < len(live):
                break
    return rows


def mix(docs: DataFrame, weights: dict[str, float] | None = None, source: str = "source", key: str = "doc_id", seed: int = 1) -> DataFrame:
    """Adds ``mix_slot``, the block's place in the mixed stream, and ``mix_position``, the row's.

    Rows of a source are shuffled by a hash of ``key`` and every row keeps exactly one place: when a source is
    used up, the rest goes on by its own weights. ``weights`` are relative; by default a source weighs the
    square root of its rows. A source without a weight, or with none above zero, gets the smallest share.
    A null source counts as the source with the empty name. Equal rows take neighbouring places."""
    name = F.coalesce(F.col(source).cast("string"), F.lit(""))
    sizes = {r["s"]: r["n"] for r in docs.groupBy(name.alias("s")).agg(F.count(F.lit(1)).alias("n")).collect()}
    given = {s: max(0.0, float((weights or {}).get(s, 0))) if weights else math.sqrt(n) for s, n in sizes.items()}
    total = sum(given.values()) or 1.0
    parts = {s: max(1, round(PARTS * w / total)) for s, w in given.items()}
    plan = schedule({s: -(-n // BLOCK_ROWS) for s, n in sizes.items()}, parts)
    table = docs.sparkSession.createDataFrame(plan, "_s string, _first long, _last long, _step long, _place long, _start long, _length long, _offset long")

    bits = max(1, math.ceil(math.log2(max(2, sum(sizes.values()))) / 2))
    keyed = docs.withColumns({"_s": name, "_h": F.xxhash64(key, F.lit(seed))}).withColumn("_slice", F.shiftrightunsigned("_h", 64 - bits))
    before = Window.partitionBy("_s").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.groupBy("_s", "_slice").agg(F.count(F.lit(1)).alias("_n")).select("_s", "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranked = keyed.withColumn("_row", F.row_number().over(Window.partitionBy("_s", "_slice").orderBy("_h", key)) - 1).join(offsets, ["_s", "_slice"])
    ranked = ranked.withColumn("_row", F.col("_row") + F.col("_before")).withColumn("_block", F.floor(F.col("_row") / BLOCK_ROWS))
    steps = table.select("_s", "_first", "_last", "_step", "_start", "_length").distinct()
    placed = ranked.join(F.broadcast(steps), "_s").where("_block >= _first and _block < _last")
    placed = placed.withColumn("_place", (F.col("_block") - F.col("_first")) % F.col("_step")).join(
        F.broadcast(table.select("_s", "_first", "_place", "_offset")), ["_s", "_first", "_place"]
    )
    slot = F.col("_start") + F.floor((F.col("_block") - F.col("_first")) / F.col("_step")) * F.col("_length") + F.col("_offset")
    kept = [c for c in docs.columns if c not in ("mix_slot", "mix_position")]
    return placed.select(*kept, slot.alias("mix_slot"), (slot * BLOCK_ROWS + F.col("_row") % BLOCK_ROWS).alias("mix_position"))


def mixed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a training stream that mixes the sources by the square root of their sizes."""
    return mix(read_table(spark, data_dir, "documents").select("doc_id", "source"))
