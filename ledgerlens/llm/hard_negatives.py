"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are exact integer inner products by the method of the Four Russians. An
anchor's components are cut into groups of eight, and the sums of all 256
subsets of a group are worked out once. The bits of the other rows' components
are packed so that one byte holds the same bit of eight components. Such a byte
is then the place of its subset in the anchor's table, and a score is the sum
of these entries, shifted by the weight of their bit.

Anchors and rows are compared block by block, so no task holds all anchors or
all rows, whatever their labels.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored

GROUP = 8
ANCHORS_PER_BLOCK, ROWS_PER_BLOCK = 1024, 8192
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 128, 1024


def whole_components(vector: str) -> F.Column:
    """Each component times 256, rounded down to a whole number."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * 256))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row for each list, filled up with zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    values = np.zeros((len(lists), width), np.int64)
    values[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return values


def bit_planes(values: np.ndarray, n_bits: int) -> np.ndarray:
    """For each row, bit and group of eight components, the byte of that bit; the last bit carries the sign."""
    bits = (values[:, None, :] >> np.arange(n_bits)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight components and each subset of it, the anchors' sums."""
    groups = anchors.reshape(len(anchors), -1, GROUP)
    sums = np.zeros((groups.shape[1], 1 << GROUP, len(anchors)), np.int64)
    for place in range(GROUP):
        # The subsets whose highest member is this one are the earlier subsets with it added.
        sums[:, 1 << place : 2 << place] = sums[:, : 1 << place] + groups[:, :, place].T[:, None]
    return sums


def inner_products(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """The score of each anchor with each row, from the rows' bit planes."""
    scores = np.empty((len(anchors), len(planes)), np.int64)
    for a in range(0, len(anchors), ANCHORS_AT_ONCE):
        tables = subset_sums(anchors[a : a + ANCHORS_AT_ONCE])
        for r in range(0, len(planes), ROWS_AT_ONCE):
            part = planes[r : r + ROWS_AT_ONCE]
            total = np.zeros((len(part), tables.shape[2]), np.int64)
            for bit in reversed(range(planes.shape[1])):
                total <<= 1
                for group, table in enumerate(tables):
                    # In two's complement the highest bit counts negative.
                    (np.subtract if bit == planes.shape[1] - 1 else np.add)(total, table[part[:, bit, group]], out=total)
            scores[a : a + ANCHORS_AT_ONCE, r : r + ROWS_AT_ONCE] = total.T
    return scores


def _block_size(n: int, most: int) -> int:
    return max(1, -(-n // most))


def _compared(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], compare, schema: str) -> DataFrame:
    """What ``compare`` returns for each block of anchors and block of rows."""
    n_anchors, n_rows = sizes
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("a", own(n_anchors)).withColumn("r", every(n_rows))
    right = rows.withColumn("r", own(n_rows)).withColumn("a", every(n_anchors))
    return left.groupBy("a", "r").cogroup(right.groupBy("a", "r")).applyInArrow(compare, schema)


def mine_hard_negatives(
    rows: DataFrame, anchors: F.Column, positives: int = 5, negatives: int = 3, band: tuple[int, int] = (50, 95)
) -> DataFrame:
    """For each anchor and positive, the highest-scoring rows of other labels within the band.

    ``rows`` has ``id``, ``label`` and ``vector`` (whole numbers); ``anchors``
    is a condition on them. An anchor's positives are its highest-scoring other
    rows of the same label. A negative scores at least ``band[0]`` and at most
    ``band[1]`` percent of the positive. Equal scores go by the smaller id.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a missing id, label, vector or component take no part. Of rows
    with the same id the one with the greatest label and vector counts. Short
    vectors are filled up with zeros. Products must fit into 64 bits. Other
    columns are ignored, and without anchors or positives nothing is returned.
    """
    usable = rows.where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    )
    row = F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<bigint>").alias("vector"))
    usable = usable.select(F.col("id").cast("long").alias("id"), row.alias("row"), anchors.alias("is_anchor"))
    usable = usable.groupBy("id").agg(F.max("row").alias("row"), F.max("is_anchor").alias("is_anchor")).select("id", "row.*", "is_anchor")
    usable = stored(usable, "vectors")
    extent = usable.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("is_anchor").alias("anchors"),
        F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width"),
        F.coalesce(F.min(F.array_min("vector")), F.lit(0)).alias("low"),
        F.coalesce(F.max(F.array_max("vector")), F.lit(0)).alias("high"),
    ).first()
    sizes = _block_size(extent.anchors, ANCHORS_PER_BLOCK), _block_size(extent.rows, ROWS_PER_BLOCK)
    width = GROUP * _block_size(extent.width, GROUP)
    n_bits = 1 + max(extent.high.bit_length(), (-extent.low - 1).bit_length() if extent.low < 0 else 0)

    def pack(batches):
        for batch in batches:
            planes = bit_planes(_matrix(pa.chunked_array([batch.column("vector")]), width), n_bits)
            packed = pa.array([row.tobytes() for row in planes], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), packed], ["id", "label", "planes"])

    def scored(anchors: pa.Table, rows: pa.Table):
        """The anchors, the rows by id, and their scores as numbers that also put the smaller id first among equals."""
        rows = rows.sort_by("id")
        planes = np.frombuffer(b"".join(rows["planes"].to_pylist()), np.uint8).reshape(len(rows), n_bits, width // GROUP)
        scores = inner_products(_matrix(anchors["vector"], width), planes)
        return rows["id"].to_numpy(), rows["label"].to_numpy(), scores * len(rows) + np.arange(len(rows))[::-1]

    least = np.iinfo(np.int64).min

    def best_positives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = {"anchor_id": [], "id": [], "score": []}
        if len(anchors) and len(rows):
            anchor_ids, anchor_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
            for label in np.unique(anchor_labels):
                mine, same = anchor_labels == label, rows.filter(pc.equal(rows["label"], int(label)))
                if len(same) == 0:
                    continue
                ids, _, keys = scored(anchors.filter(pa.array(mine)), same)
                keys[anchor_ids[mine][:, None] == ids] = least
                top = np.argpartition(keys, -min(positives, len(ids)), axis=1)[:, -positives:]
                keys = np.take_along_axis(keys, top, axis=1)
                real = keys != least
                found["anchor_id"].append(np.repeat(anchor_ids[mine], real.sum(axis=1)))
                found["id"].append(ids[top][real])
                found["score"].append(keys[real] // len(ids))
        return pa.table({name: np.concatenate([*parts, np.zeros(0, np.int64)]) for name, parts in found.items()})

    def best_negatives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        found = []
        if len(anchors) and len(rows):
            ids, labels, keys = scored(anchors, rows)
            keys[anchors["label"].to_numpy()[:, None] == labels] = least
            for anchor, goals, own in zip(anchors["id"].to_pylist(), anchors["positives"].to_pylist(), keys):
                own.sort()
                for goal in goals:
                    # The places below the first key that is too high.
                    end = int(np.searchsorted(own, (band[1] * goal["score"] // 100 + 1) * len(ids)))
                    for key in own[max(0, end - negatives) : end].tolist():
                        if key != least and 100 * (key // len(ids)) >= band[0] * goal["score"]:
                            found.append((anchor, goal["id"], goal["score"], int(ids[len(ids) - 1 - key % len(ids)]), key // len(ids)))
        return pa.table({name: pa.array([row[i] for row in found], pa.int64()) for i, name in enumerate(names)})

    packed = stored(usable.mapInArrow(pack, "id long, label long, planes binary"), "bit-planes")
    chosen = usable.where("is_anchor").select("id", "label", "vector")
    close = _compared(chosen, packed, sizes, best_positives, "anchor_id long, id long, score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    close = close.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    close = close.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    goals = stored(chosen.join(close, "id"), "positives")
    hard = _compared(
        goals, packed, sizes, best_negatives,
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    hard = hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
