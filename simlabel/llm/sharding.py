"""Shards of nearly equal size: a minimax partition of texts in hash order.

Documents stand in the order of their text's hash, cut into ``PLACES`` atomic groups;
equal texts have one hash, so they share a group and a shard.  A binary search finds the
smallest shard capacity with which the groups, taken in order, fill no more than the
wanted number of shards, and the order is cut under that capacity.  Only the groups' sizes
leave the cluster: ``PLACES`` numbers at most, however many documents there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simlabel.session import materialize

PLACES = 1 << 17
# Documents of a shard are numbered in cells of about so many, by the hash of their id.
CELL_ROWS = 20_000


def smallest_capacity(sums: np.ndarray, shards: int) -> int:
    """The least capacity that lets ``shards`` shards hold all groups in order.

    ``sums`` are the groups' running totals, from 0.
    """

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = np.searchsorted(sums, sums[at] + capacity, "right") - 1
        return at == len(sums) - 1

    low, high = int(np.diff(sums).max(initial=0)), int(sums[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def minimax_cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard but the last ends, as a number of groups; no shard exceeds the least capacity.

    Within that capacity each cut lies as near as can be to an equal share of what is left.
    """
    sums = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    capacity = smallest_capacity(sums, shards)
    earliest = [len(sums) - 1]  # from where the shards to come can still hold the rest
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(sums, sums[earliest[-1]] - capacity, "left")))
    cuts, at = [], 0
    for k in range(shards - 1, 0, -1):
        share = sums[at] + (sums[-1] - sums[at]) / (k + 1)
        cut = int(np.searchsorted(sums, share, "left"))
        if cut and share - sums[cut - 1] < sums[cut] - share:
            cut -= 1
        reach = int(np.searchsorted(sums, sums[at] + capacity, "right")) - 1
        at = min(max(cut, earliest[k - 1], at), reach)
        cuts.append(at)
    return np.array(cuts, np.int64)


def assign_shards(docs: DataFrame, shards: int = 40, overhead: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, size, text_crc32, shard (from 0) and slot (gapless from 0 in each shard).

    A document's size is its text's UTF-8 bytes plus ``overhead``; a null text has none.
    Equal texts share a shard, so one text that outweighs an equal share makes its shard
    larger than the others.  Rows with null or repeated ids are sharded like any other.  An
    empty table gives no rows.
    """
    text = F.coalesce(docs[text_col].cast("binary"), F.lit(b""))
    place = F.pmod(F.xxhash64(text), F.lit(PLACES)).cast("int")
    columns = {"doc_id": docs[id_col], "size": F.octet_length(text).cast("long") + overhead, "text_crc32": F.crc32(text), "place": place}
    sized = materialize(docs.select(*(c.alias(n) for n, c in columns.items())), "document-sizes")
    groups = sorted((r["place"], r["size"], r["n"]) for r in sized.groupBy("place").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect())
    places, sizes, counts = np.array(groups, np.int64).reshape(-1, 3).T
    firsts = [int(places[c]) for c in minimax_cuts(sizes, shards) if c < len(places)]
    shard = F.array_size(F.filter(F.lit(firsts or [PLACES]).cast("array<int>"), lambda first: first <= F.col("place")))
    cells = int(counts.sum()) // (shards * CELL_ROWS) + 1
    placed = sized.withColumns({"shard": shard, "cell": F.pmod(F.xxhash64("doc_id", "size"), F.lit(cells))})
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cell_starts = placed.groupBy("shard", "cell").count().select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id")) - 1
    numbered = placed.withColumn("within", within).join(cell_starts, ["shard", "cell"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("within")).alias("slot"))
