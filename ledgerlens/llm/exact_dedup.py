"""Exact copies of texts, found with an extendible-hash index on shared files.

A text's 64-bit fingerprint decides its bucket: the leading bits look up the
directory, which doubles and splits the buckets that hold too many bytes. Each
bucket is one range of fingerprints and has one owner task, which walks its
texts in fingerprint order. Texts with one fingerprint form a chain, and equal
bytes decide which entry of the chain a text belongs to, so colliding
fingerprints never merge different texts.

A large group of copies cannot fill a bucket: readers merge copies before the
shuffle, so an owner receives one row for each reader's batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import lower_ascii, numbered, place, renamed, stored, text_of

ENTRY = "bucket int, fingerprint long, text_sha256 string, keep_id long, group_size long"


def split_buckets(bytes_by_prefix: dict[int, int], max_depth: int, bucket_bytes: int) -> list[int]:
    """The directory: the bucket number for each leading bit pattern, in order.

    Starts with one bucket and doubles the directory while a bucket holds more
    than ``bucket_bytes``; only overfull buckets split. ``bytes_by_prefix``
    counts bytes by the first ``max_depth`` bits.
    """
    ranges = [(0, 1 << max_depth)]
    totals = [0]
    for prefix in range(1 << max_depth):
        totals.append(totals[-1] + bytes_by_prefix.get(prefix, 0))
    depth = 0
    while depth < max_depth and any(totals[b] - totals[a] > bucket_bytes for a, b in ranges if b - a == 1 << max_depth - depth):
        half = 1 << max_depth - depth - 1
        halves = []
        for a, b in ranges:
            overfull = b - a == 2 * half and totals[b] - totals[a] > bucket_bytes
            halves += [(a, a + half), (a + half, b)] if overfull else [(a, b)]
        ranges, depth = halves, depth + 1
    step = 1 << max_depth - depth
    return [number for number, (a, b) in enumerate(ranges) for _ in range((b - a) // step)]


def _merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct text of a batch, with its copies counted."""
    for batch in batches:
        merged = pa.Table.from_batches([batch]).group_by(["bucket", "fingerprint", "text"])
        merged = merged.aggregate([("doc_id", "max"), ("doc_id", "count", pc.CountOptions(mode="all"))])
        yield from merged.rename_columns(["bucket", "fingerprint", "text", "keep_id", "group_size"]).to_batches()


def _entries(bucket: int, fingerprint: int, chain: dict[bytes, list]) -> list[tuple]:
    return [(bucket, fingerprint, hashlib.sha256(text).hexdigest(), *entry) for text, entry in chain.items()]


def _chain_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index entries of a bucket whose rows come in fingerprint order; holds one chain at a time."""
    names = [part.split()[0] for part in ENTRY.split(", ")]
    types = [pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    at, chain = None, {}
    for batch in batches:
        out = []
        texts = batch.column("text").cast(pa.binary())
        rows = zip(*(batch.column(name).to_pylist() for name in ("bucket", "fingerprint", "keep_id", "group_size")))
        for number, (bucket, fingerprint, keep_id, size) in enumerate(rows):
            if at != (bucket, fingerprint):
                if chain:
                    out += _entries(*at, chain)
                at, chain = (bucket, fingerprint), {}
            entry = chain.setdefault(texts[number].as_py(), [None, 0])
            entry[0] = keep_id if entry[0] is None else max(entry[0], keep_id if keep_id is not None else entry[0])
            entry[1] += size
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
    if chain:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*_entries(*at, chain)), types)], names)


def build_index(texts: DataFrame, max_depth: int = 16, bucket_bytes: int = 16 << 20) -> DataFrame:
    """Index entries, one for each distinct text, from rows with ``doc_id``, ``text`` and ``fingerprint``.

    The entries lie in a folder for each bucket, in fingerprint order. The
    directory has at most 2 to the power ``max_depth`` places, which bounds
    what the driver counts and what is broadcast. A bucket at full depth may
    exceed ``bucket_bytes``: its owner still holds one chain at a time.
    """
    spark = texts.sparkSession
    prefix = F.shiftrightunsigned("fingerprint", 64 - max_depth).cast("int")
    lengths = texts.groupBy("fingerprint").agg(F.max(F.octet_length("text").cast("long")).alias("n_bytes"))
    counted = lengths.groupBy(prefix.alias("prefix")).agg(F.sum("n_bytes").alias("n_bytes"))
    directory = split_buckets({r.prefix: r.n_bytes for r in counted.collect()}, max_depth, bucket_bytes)
    depth = len(directory).bit_length() - 1
    buckets = spark.createDataFrame(list(enumerate(directory)), "place int, bucket int")

    placed = F.shiftrightunsigned("fingerprint", 64 - depth).cast("int") if depth else F.lit(0)
    routed = texts.withColumn("place", placed).join(F.broadcast(buckets), "place")
    columns = "bucket int, fingerprint long, text string, keep_id long, group_size long"
    merged = routed.select("bucket", "fingerprint", "text", "doc_id").mapInArrow(_merge_copies, columns)
    owned = merged.repartitionById(directory[-1] + 1, F.col("bucket")).sortWithinPartitions("fingerprint")
    return stored(owned.mapInArrow(_chain_texts, ENTRY), "text-index", "bucket")


def mark_copies(docs: DataFrame, **sizes: int) -> DataFrame:
    """Every document with its group of equal texts.

    Texts are equal when they are identical after A to Z are put in lower case.
    Adds ``keep_id`` (the largest document id of the group, whose row stays),
    ``group_size`` (rows), ``kept`` and ``text_sha256`` (of the lower-cased
    text). ``sizes`` goes to ``build_index``.

    A missing text equals an empty one. A missing id is less than any other,
    and rows that repeat both id and text share their verdict. An empty table
    gives an empty table.
    """
    rows = numbered(docs).withColumn("doc_id", F.col(place(docs, "doc_id")))
    rows = rows.withColumn("text", lower_ascii(text_of(place(docs, "text"))))
    rows = rows.withColumn("fingerprint", F.xxhash64("text"))
    index = build_index(rows.select("doc_id", "text", "fingerprint"), **sizes)
    found = rows.withColumn("text_sha256", F.sha2("text", 256)).drop("text").join(index, ["fingerprint", "text_sha256"])
    return renamed(
        found,
        docs,
        keep_id=F.col("keep_id"),
        group_size=F.col("group_size"),
        kept=F.col("doc_id").eqNullSafe(F.col("keep_id")),
        text_sha256=F.col("text_sha256"),
    )


def copy_report(spark, data_dir: str) -> DataFrame:
    """For each document: which document of its group of equal texts stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
