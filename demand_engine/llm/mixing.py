"""Interleave sources to exact target weights by Pfair scheduling.

Documents of a source are cut into blocks, and every slot of the mixture takes one block.
Block j of a source with share w is released at slot floor(j / w) and due by slot
ceil((j + 1) / w). Of the released blocks, each slot takes the one due first. As the shares
add up to one, no block is ever late, so at any slot every source is less than one block away
from its exact share.

The slots are dealt out one after another, so their number is bounded: a larger corpus gets
larger blocks, not more of them. When a source runs out, a new phase begins in which the
others share its slots.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_engine.llm.ranks import number_within
from demand_engine.session import table_path

#: Documents of a block, unless the corpus needs larger ones for its number of slots.
BLOCK_ROWS = 16
MOST_SLOTS = 1 << 20
#: Weights are whole numbers with about this sum.
WHOLE = 1 << 40
#: Column that carries a document's place in the mixture.
PLACE = "mixture_position"


def whole_shares(weights: np.ndarray) -> list[int]:
    """Whole numbers in proportion to ``weights``; a share is one of them divided by their sum."""
    total = float(weights.sum())
    return [max(1, round(float(w) / total * WHOLE)) for w in weights]


def schedule(blocks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The source of every slot, for sources with so many ``blocks``."""
    left, order = [int(b) for b in blocks], []
    while active := [i for i, b in enumerate(left) if b]:
        parts = dict(zip(active, whole_shares(weights[active])))
        whole = sum(parts.values())
        taken = dict.fromkeys(active, 0)
        waiting, due = [(0, i) for i in active], []
        slot, i = 0, active[0]
        while taken[i] < left[i]:
            while waiting and waiting[0][0] <= slot:
                _, i = heapq.heappop(waiting)
                heapq.heappush(due, (-(-(taken[i] + 1) * whole // parts[i]), i))
            _, i = heapq.heappop(due)
            order.append(i)
            taken[i] += 1
            heapq.heappush(waiting, (taken[i] * whole // parts[i], i))
            slot += 1
        for i, n in taken.items():
            left[i] -= n
    return np.array(order, np.int64)


def mix_sources(
    documents: DataFrame, weights: dict[str | None, float] | None = None, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """(doc_id, source, block, slot, position): the place of every document in the mixture.

    ``weights`` gives target weights by source; a source it lacks, or one with a weight of
    0, follows after the others have ended. Without ``weights`` a source's target is the
    square root of its number of documents. A null source is a source of its own. The
    documents of a source come in a fixed shuffled order. ``position`` rises along the
    mixture; it has gaps where a source's last block is not full. ``block_rows`` grows with a
    corpus that would fill more than ``MOST_SLOTS`` slots.
    """
    rows = documents.select("doc_id", "source")
    counts = sorted(((r["source"], r["count"]) for r in rows.groupBy("source").count().collect()), key=lambda x: (x[0] is not None, x[0]))
    names = [s for s, _ in counts]
    sizes = np.array([n for _, n in counts], np.int64)
    block_rows = max(block_rows, -(-int(sizes.sum()) // MOST_SLOTS))
    blocks = -(-sizes // block_rows)
    target = np.sqrt(sizes) if weights is None else np.array([weights.get(s, 0.0) for s in names], float)
    order = [np.zeros(0, np.int64)]
    for chosen in (np.flatnonzero(target > 0), np.flatnonzero(~(target > 0))):
        if len(chosen):
            share = target[chosen] if (target[chosen] > 0).all() else np.sqrt(sizes[chosen])
            order.append(chosen[schedule(blocks[chosen], share)])
    slots = np.argsort(np.concatenate(order), kind="stable")
    source = np.repeat(np.arange(len(names)), blocks)
    plan = pa.table({
        "_source": pa.array(names, pa.string()).take(pa.array(source)),
        "_block": np.arange(len(source)) - np.repeat(np.cumsum(blocks) - blocks, blocks),
        "slot": slots,
    })
    numbered = number_within(rows, "source", F.col("doc_id"), "_number").withColumn("block", F.floor(F.col("_number") / block_rows))
    planned = documents.sparkSession.createDataFrame(plan)
    placed = numbered.join(planned, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
    return placed.select(
        "doc_id", "source", "block", "slot", (F.col("slot") * block_rows + F.col("_number") % block_rows).alias("position")
    )


def mixed_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every row of ``documents`` in a mixture of its sources."""
    return mix_sources(spark.read.parquet(table_path(data_dir, "documents")))


def in_mixed_order(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """``documents`` sorted into the mixture of their sources, with their place in it as ``PLACE``; every row is kept.

    Rows that repeat a doc_id within a source stand together, at the first of their places.
    """
    places = mix_sources(documents).groupBy("doc_id", "source").agg(F.min("position").alias("position"))
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("_id"), F.col("source").alias("_source"))
    joined = rows.join(places, rows["_id"].eqNullSafe(places["doc_id"]) & rows["_source"].eqNullSafe(places["source"]))
    return joined.orderBy("position").select("row.*", F.col("position").alias(PLACE))
