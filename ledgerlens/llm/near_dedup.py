"""Near-duplicate texts by the Jaccard similarity of their five-word shingles.

Signatures are DartMinHash: every shingle throws darts at random ranks and
coordinates, the same ones in every text; a heavier shingle throws more. A text
looks at the darts below a rank that depends on its total weight, and each
coordinate keeps the earliest dart. The work grows with the number of shingles
plus the number of coordinates, and not with their product.
Near-duplicates are measured as sets, so ``near_classes`` gives every shingle weight 1.

Texts that agree on a whole band of coordinates share a bucket. Its members are
first compared with one leader at a time: with the one that has the fewest
shingles (which lies closest to the others when copies differ by added text),
then with a random one. This joins large groups of copies without their pairs.
Members that are still in different classes are then compared with each other,
so every pair that shares a bucket is settled. Sketches rule most of these pairs
out without their texts: a sketch is a row of bits that each shingle flips one
of, so two texts differ in at least as many shingles as their sketches in bits.
The comparison itself is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import numbered, place, renamed, stored, text_of, windows, word_hashes
from ledgerlens.session import checkpoint_root

WINDOW = 5
SLICE_SHINGLES = 1 << 19
SKETCH_LONGS = 16


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def dart_signatures(shingles: np.ndarray, weights: np.ndarray, owner: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """A row of ``size`` darts for each text; two texts agree on a coordinate as often as they are similar.

    ``shingles`` are hashes with whole-number ``weights``, and ``owner`` is the
    number of the text that each belongs to. A shingle may be repeated. Texts
    without shingles get zeros.
    """
    extra = np.repeat(np.arange(len(weights)), weights)
    # Each unit of weight is a strip of its own, which throws its own darts.
    unit = np.arange(len(extra)) - np.repeat(np.cumsum(weights) - weights, weights)
    strips, owner = _mixed(shingles[extra] + unit.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), owner[extra]
    total = np.maximum(np.bincount(owner, minlength=n_texts), 1)
    reach = (np.log(size) + 3) / total
    best = np.full(n_texts * size, np.uint64(0xFFFFFFFFFFFFFFFF))
    todo = np.bincount(owner, minlength=n_texts) > 0
    while todo.any():
        live = np.flatnonzero(todo[owner])
        rank, state = np.zeros(len(live)), strips[live]
        while len(live):
            # The ranks of a strip's darts are the arrivals of a Poisson process.
            state = _mixed(state + np.uint64(0xD1B54A32D192ED03))
            rank = rank - np.log(((state >> np.uint64(11)) + 0.5) / 2.0**53) / size
            hit = rank <= reach[owner[live]]
            live, rank, state = live[hit], rank[hit], state[hit]
            dart = _mixed(state ^ np.uint64(0xA0761D6478BD642F))
            place_hit = owner[live] * size + (dart % np.uint64(size)).astype(np.int64)
            # The high half orders darts by rank, the low half tells them apart.
            order = rank.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
            np.minimum.at(best, place_hit, order | (dart >> np.uint64(32)))
        # A text with an empty coordinate looks again, twice as far.
        todo &= (best.reshape(n_texts, size) == np.uint64(0xFFFFFFFFFFFFFFFF)).any(axis=1)
        reach = np.where(todo, reach * 2, reach)
    best[best == np.uint64(0xFFFFFFFFFFFFFFFF)] = 0
    return best.reshape(n_texts, size)


def _band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    keys = np.zeros((len(signatures), bands), np.uint64)
    for column in signatures.reshape(len(signatures), bands, -1).transpose(2, 0, 1):
        keys = _mixed(keys * np.uint64(3) + column)
    return _mixed(keys + np.arange(bands, dtype=np.uint64)).view(np.int64)


def _sketches(shingles: np.ndarray, owner: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of different shingles of each text, and its sketch."""
    _, first = np.unique(_mixed(shingles + _mixed(owner.astype(np.uint64) + np.uint64(1))), return_index=True)
    shingles, owner = _mixed(shingles[first]), owner[first]
    sketches = np.zeros(n_texts * SKETCH_LONGS, np.uint64)
    at = owner * SKETCH_LONGS + ((shingles >> np.uint64(6)) % np.uint64(SKETCH_LONGS)).astype(np.int64)
    np.bitwise_xor.at(sketches, at, np.uint64(1) << (shingles & np.uint64(63)))
    return np.bincount(owner, minlength=n_texts), sketches.view(np.int64)


def _signed(texts: DataFrame, bands: int, rows: int) -> DataFrame:
    """``copy``, ``n_words``, ``n_shingles``, ``sketch`` and the band ``keys`` of each row, from its word hashes."""

    def lists_of(parts: list[np.ndarray], n: int, size: int) -> pa.ListArray:
        flat = np.concatenate(parts).reshape(-1) if parts else np.zeros(0, np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * size, pa.int32()), pa.array(flat))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("hashes")
            words, ends = lists.flatten().to_numpy().view(np.uint64), np.cumsum(lists.value_lengths().to_numpy())
            keys, counts, sketches, start = [], [np.zeros(0, np.int64)], [], 0
            while start < len(lists):
                base = ends[start - 1] if start else 0
                stop = min(int(np.searchsorted(ends, base + SLICE_SHINGLES)) + 1, len(lists))
                part, upto = words[base : ends[stop - 1]], ends[start:stop] - base
                owner = np.repeat(np.arange(stop - start), np.diff(upto, prepend=0))
                rolled = part
                for k in range(1, WINDOW):
                    rolled = _mixed(rolled) + np.concatenate([part[k:], np.zeros(min(k, len(part)), np.uint64)])[: len(part)]
                # A window ends within its text; a text of fewer words has the one that starts it.
                first = upto - np.diff(upto, prepend=0)
                at = np.arange(len(part))
                inside = (at + WINDOW <= upto[owner]) if len(part) else np.zeros(0, bool)
                short = np.diff(upto, prepend=0) < WINDOW
                for i in np.flatnonzero(short & (upto > first)):
                    inside[first[i]] = True
                    rolled[first[i]] = np.bitwise_xor.reduce(_mixed(part[first[i] : upto[i]] + np.arange(upto[i] - first[i], dtype=np.uint64)))
                weights = np.ones(int(inside.sum()), np.int64)
                n_shingles, sketch = _sketches(rolled[inside], owner[inside], stop - start)
                counts.append(n_shingles)
                sketches.append(sketch)
                keys.append(_band_keys(dart_signatures(rolled[inside], weights, owner[inside], stop - start, bands * rows), bands))
                start = stop
            made = [pa.array(np.concatenate(counts), pa.int32()), lists_of(sketches, len(lists), SKETCH_LONGS), lists_of(keys, len(lists), bands)]
            names = [*batch.schema.names[:-1], "n_shingles", "sketch", "keys"]
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["hashes"]).columns, *made], names)

    return texts.mapInArrow(sign, "copy string, doc_id long, n_words int, n_shingles int, sketch array<bigint>, keys array<bigint>")


def _classes(links: DataFrame, old: DataFrame | None) -> DataFrame:
    """``copy`` and ``class`` for every text with a link: the least text that links lead to."""
    if old is not None:
        links = links.unionByName(old.select("copy", F.col("class").alias("leader")))
    both = links.unionByName(links.select(F.col("leader").alias("copy"), F.col("copy").alias("leader"))).distinct()
    edges = stored(both, "near-links")
    least = edges.groupBy("copy").agg(F.least("copy", F.min("leader")).alias("class"))
    checkpoint_root(links.sparkSession)
    while True:
        least = stored(least, "near-classes")
        seen = least.select(F.col("copy").alias("leader"), F.col("class").alias("of_leader"))
        nearest = edges.join(seen, "leader").groupBy("copy").agg(F.min("of_leader").alias("near"))
        jump = least.select(F.col("copy").alias("class"), F.col("class").alias("further"))
        moved = least.join(nearest, "copy").join(jump, "class")
        moved = moved.select("copy", F.least("class", "near", "further").alias("now"), F.col("class").alias("was"))
        moved = stored(moved, "near-classes")
        least = moved.select("copy", F.col("now").alias("class"))
        if moved.where("now != was").isEmpty():
            return least


def near_classes(docs: DataFrame, similarity: float = 0.8, bands: int = 24, rows: int = 5) -> DataFrame:
    """Every document with its class of near-duplicate texts.

    Texts whose five-word shingles have a Jaccard similarity of at least
    ``similarity`` are linked, and links join classes. Adds ``keep_id`` (the
    largest document id of the class, whose row stays), ``class_size`` (rows)
    and ``kept``. With 24 bands of 5 coordinates a pair at 0.8 misses all
    buckets once in 14,000 times.

    A text with fewer than five words has one shingle, all of it. Texts without
    words, and missing ones, are alike to nothing and always stay. A missing id
    is less than any other; rows that repeat id and text share their verdict.
    An empty table gives an empty table.
    """
    text = text_of(place(docs, "text"))
    hashes = word_hashes(text)
    named = numbered(docs).withColumn("doc_id", F.col(place(docs, "doc_id")))
    # Texts with the same words in the same order are one text from here on.
    copies = named.withColumn("copy", F.md5(F.array_join(F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)), " ")))
    worded = copies.select("copy", "doc_id", hashes.alias("hashes"))
    signed = _signed(worded.select("copy", "doc_id", F.size("hashes").alias("n_words"), "hashes"), bands, rows)
    signed = stored(signed.where("n_words > 0").groupBy("copy").agg(F.any_value(F.struct("n_words", "n_shingles", "sketch", "keys")).alias("of"), F.max("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n_rows")), "near-signatures")
    members = signed.select("copy", "of.n_words", F.explode("of.keys").alias("key"))

    leaders = members.groupBy("key").agg(
        F.min(F.struct("n_words", "copy"))["copy"].alias("shortest"),
        F.min(F.struct(F.xxhash64("key", "copy").alias("at"), "copy"))["copy"].alias("random"),
        F.count(F.lit(1)).alias("n"),
    )
    leaders = stored(leaders.where("n > 1"), "near-leaders")
    met = stored(members.join(leaders, "key").select("key", "copy", "shortest", "random", "n"), "near-met")
    # One row of the table carries each text that takes part.
    involved = met.select("copy").distinct()
    carriers = involved.join(signed.select("copy", "doc_id"), "copy").withColumnsRenamed({"copy": "of_copy", "doc_id": "of_doc"})
    carried = (F.col("copy") == F.col("of_copy")) & F.col("doc_id").eqNullSafe(F.col("of_doc"))
    texts = copies.select("copy", "doc_id", text.alias("text")).join(carriers, carried).select("copy", "text")
    texts = stored(texts.dropDuplicates(["copy"]), "near-texts")

    classes = None
    for leader in ("shortest", "random"):
        asked = met.select("copy", F.col(leader).alias("leader")).where("copy != leader").distinct()
        if classes is not None:
            mine, theirs = classes.withColumnRenamed("class", "mine"), classes.toDF("leader", "theirs")
            apart = ~F.coalesce(F.col("mine") == F.col("theirs"), F.lit(False))
            asked = asked.join(mine, "copy", "left").join(theirs, "leader", "left").where(apart).select("copy", "leader")
        classes = _classes(_similar(asked, texts, similarity), classes)
    asked = stored(_unsettled(met, classes, signed.select("copy", "of.n_shingles", "of.sketch"), similarity), "near-pairs")
    if not asked.isEmpty():
        classes = _classes(_similar(asked, texts, similarity), classes)

    of_text = signed.join(classes, "copy", "left").select("copy", "doc_id", "n_rows", F.coalesce("class", "copy").alias("class"))
    of_text = stored(of_text, "near-texts")
    sizes = of_text.groupBy("class").agg(F.max("doc_id").alias("keep_id"), F.sum("n_rows").alias("class_size"))
    labels = stored(of_text.join(sizes, "class").select("copy", "keep_id", "class_size"), "near-labels")
    found = copies.join(labels, "copy", "left")
    alone = F.col("class_size").isNull()
    return renamed(
        found,
        docs,
        keep_id=F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")),
        class_size=F.coalesce("class_size", F.lit(1)),
        kept=alone | F.col("doc_id").eqNullSafe(F.col("keep_id")),
    )


def _unsettled(met: DataFrame, classes: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """The pairs that share a bucket, are in different classes and may be similar by their sketches."""
    # Leaders have been compared with all members of their buckets.
    rest = met.where("n > 2 AND copy != shortest AND copy != random")
    rest = rest.join(classes, "copy", "left").join(classes.toDF("shortest", "of_shortest"), "shortest", "left")
    rest = rest.select("key", "copy", F.coalesce("class", "copy").alias("class"), F.coalesce("of_shortest", "shortest").alias("main"))
    rest = stored(rest.withColumn("stray", F.col("class") != F.col("main")).drop("main"), "near-rest")
    # Of each pair in different classes, one at least is outside the class of the shortest text.
    strays = rest.where("stray").drop("stray")
    others = rest.join(strays.select("key").distinct(), "key", "left_semi")
    mine = strays.join(sketches, "copy").select("key", "copy", "class", "n_shingles", "sketch")
    theirs = others.join(sketches, "copy").select("key", "copy", "class", "n_shingles", "sketch", "stray")
    theirs = theirs.toDF("key", "leader", "of_leader", "n_theirs", "their_sketch", "stray")
    bits = sum((F.bit_count(F.get("sketch", i).bitwiseXOR(F.get("their_sketch", i))) for i in range(SKETCH_LONGS)), F.lit(0))
    most = (F.col("n_shingles") + F.col("n_theirs")) * ((1 - similarity) / (1 + similarity)) + 1e-6
    may_be = (F.abs(F.col("n_shingles") - F.col("n_theirs")) <= most) & (bits <= most)
    once = ~F.col("stray") | (F.col("copy") < F.col("leader"))
    pairs = mine.join(theirs, (mine.key == theirs.key) & once & may_be & (F.col("class") != F.col("of_leader")))
    return pairs.select("copy", "leader").distinct()


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose shingles have at least this Jaccard similarity."""
    other = texts.toDF("leader", "other")
    rows = pairs.join(texts, "copy").join(other, "leader")
    rows = rows.withColumn("a", word_hashes(F.col("text"))).withColumn("b", word_hashes(F.col("other")))
    whole = lambda name: F.array(F.xxhash64(name))
    shingles = lambda name: F.when(F.size(name) >= WINDOW, windows(name, WINDOW)).otherwise(whole(name))
    rows = rows.select("copy", "leader", F.array_distinct(shingles("a")).alias("a"), F.array_distinct(shingles("b")).alias("b"))
    shared = F.size(F.array_intersect("a", "b"))
    rows = rows.select("copy", "leader", shared.alias("shared"), (F.size("a") + F.size("b")).alias("both"))
    rows = stored(rows, "near-compared")
    return rows.where(F.col("shared") >= similarity * (F.col("both") - F.col("shared"))).select("copy", "leader")


def near_copy_report(spark, data_dir: str) -> DataFrame:
    """For each document: its class of near-duplicates, by the id of the document that stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return near_classes(docs).select("doc_id", "keep_id", "class_size", "kept")
