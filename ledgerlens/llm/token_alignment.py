"""Alignment of two tokenizers: which of their tokens cover the same bytes of a text.

The ends of both tokenizers' tokens, in bytes, are two sorted lists. Merging
them yields the overlaps of tokens one by one, and where two ends coincide a
group is complete. The merge is cut along diagonals: a binary search finds how
many of the first d ends come from each list, for any d. So the ends of many
texts, short or long, fall into pieces of equal size that are merged
independently, here side by side in numpy, and groups that cross a border
between pieces are put together by counting the groups that earlier pieces
complete.

A group's last tokens, one of each tokenizer, are linked. How often two ids are
linked in the whole corpus tells how well one stands for the other.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.byte_bpe import SPLIT, ByteBpe, byte_characters
from ledgerlens.llm.common import numbered, place, renamed, stored

BYTE_LEVEL_FILE, PIECES_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
SLICE_BYTES = 1 << 20
PIECE_ENDS = 256
# A pair of ids is common if it has at least this share of all links; so there are at most as many as its inverse.
COMMON_PAIRS = 50_000
LINKS = T.ArrayType(T.StructType([T.StructField(name, T.IntegerType()) for name in ("a", "b", "times")]))


def splits(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """For each d, how many of the first d numbers of both sorted lists come from ``a``, which goes first among equals."""
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (searching := low < high).any():
        middle = (low + high) // 2
        more = searching & (a[np.minimum(middle, len(a) - 1)] <= b[np.maximum(diagonals - middle - 1, 0)])
        low, high = np.where(more, middle + 1, low), np.where(searching & ~more, middle, high)
    return low


def overlaps(a: np.ndarray, b: np.ndarray, size: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All overlaps of tokens with the ends ``a`` and ``b``, in order.

    Returns the number of either token, whether both end together, and the
    number of the group. The last ends must be equal.
    """
    starts = np.arange(0, len(a) + len(b), size)
    i = splits(a, b, starts)
    j = starts - i
    # A border for the pieces that have used up a list.
    a, b = np.append(a, np.iinfo(np.int64).max), np.append(b, np.iinfo(np.int64).max)
    shape = (size, len(starts))
    of_a, of_b, is_new, together = np.zeros(shape, np.int64), np.zeros(shape, np.int64), np.zeros(shape, bool), np.zeros(shape, bool)
    for step in range(size):
        next_a, next_b = a[i], b[j]
        from_a = next_a <= next_b
        of_a[step], of_b[step] = i, j
        together[step] = (next_a == next_b) & (i < len(a) - 1)
        # If the last end of a was here too, that step has told of this overlap.
        is_new[step] = np.where(from_a, i < len(a) - 1, (i == 0) | (a[i - 1] != next_b))
        i = np.minimum(i + from_a, len(a) - 1)
        j = np.minimum(j + ~from_a, len(b) - 1)
    # The last piece runs on past the end.
    is_new[len(a) + len(b) - 2 - starts[-1] :, -1] = False
    together &= is_new
    within = np.cumsum(together, axis=0)
    group = within - together + np.cumsum(within[-1]) - within[-1]
    return tuple(found.T[is_new.T] for found in (of_a, of_b, together, group))


class TokenBytes:
    """The bytes that each token id stands for."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.lengths = np.array([len(token) for token in tokens], np.int64)
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def joined(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        return self._bytes[np.repeat(self._starts[ids] - (ends - lengths), lengths) + np.arange(lengths.sum())].tobytes()


class Aligner:
    """Both tokenizers, from the contents of their files."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        import sentencepiece
        from tokenizers import Tokenizer, pre_tokenizers

        tokenizer = Tokenizer.from_str(byte_level)
        tokenizer.encode_special_tokens = True
        # Texts arrive split, so that what repeats is encoded once.
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        byte_of = {letter: byte for byte, letter in enumerate(byte_characters())}
        vocabulary = {number: token for token, number in json.loads(byte_level)["model"]["vocab"].items()}
        spelled = [bytes(byte_of.get(letter, 0) for letter in vocabulary.get(number, "")) for number in range(max(vocabulary) + 1)]
        self._a_bytes = TokenBytes(spelled)
        self._a = ByteBpe(tokenizer, np.zeros(0, np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64), {})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self._b_bytes = TokenBytes([
            bytes([int(piece[3:5], 16)]) if self._b.is_byte(number) else piece.replace("▁", " ").encode()
            for number, piece in ((number, self._b.id_to_piece(number)) for number in range(len(self._b)))
        ])
        n_ids = max(len(spelled), len(self._b))
        #: Each id with what may follow it in a list of groups.
        self._listed = np.array([f"{number}{after}" for number in range(n_ids) for after in ",|;"], object)

    def align(self, texts: list[str | None], split: pa.ListArray) -> dict[str, list]:
        """The columns that ``align_texts`` adds."""
        a_ids = self._a.encode(split)
        b_ids = [np.array(ids, np.int64) for ids in self._b.encode([text or "" for text in texts], num_threads=1)]
        for at, text in enumerate(texts):
            spaced = b" " + (text or "").encode()
            if not text or self._a_bytes.joined(a_ids[at]) != spaced or self._b_bytes.joined(b_ids[at]) != spaced:
                a_ids[at] = b_ids[at] = np.zeros(0, np.int64)
        n_a, n_b = (np.array([len(ids) for ids in every], np.int64) for every in (a_ids, b_ids))
        a, b = (np.concatenate(every).astype(np.int64) for every in (a_ids, b_ids))
        if len(a) == 0:
            return {"n_a": n_a, "n_b": n_b, "n_groups": n_a, "groups": [""] * len(texts), "links": [[]] * len(texts)}
        of_a, of_b, together, group = overlaps(np.cumsum(self._a_bytes.lengths[a]), np.cumsum(self._b_bytes.lengths[b]))

        # Each group lists its tokens of a, then those of b.
        a_group, b_group = np.empty_like(a), np.empty_like(b)
        a_group[of_a], b_group[of_b] = group, group
        last_a, last_b = of_a[together], of_b[together]
        b_before = np.concatenate([[0], last_b[:-1] + 1])
        codes = np.empty(len(a) + len(b), np.int64)
        after_a, after_b = np.zeros_like(a), np.zeros_like(b)
        after_a[last_a], after_b[last_b] = 1, 2
        codes[np.arange(len(a)) + b_before[a_group]] = 3 * a + after_a
        codes[np.arange(len(b)) + last_a[b_group] + 1] = 3 * b + after_b
        listed = self._listed[codes].tolist()
        ends = np.cumsum(n_a + n_b)
        groups = ["".join(listed[start:end])[:-1] for start, end in zip(ends - n_a - n_b, ends)]

        upto = np.searchsorted(last_a, np.cumsum(n_a))
        n_groups = np.diff(upto, prepend=0)
        pairs = (a[last_a] << 32) | b[last_b]
        links = [np.unique(pairs[end - n : end], return_counts=True) for end, n in zip(upto, n_groups)]
        return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "groups": groups, "links": links}


def _link_lists(links: list) -> pa.ListArray:
    pairs = np.concatenate([np.zeros(0, np.int64), *(pairs for pairs, _ in filter(len, links))])
    times = np.concatenate([np.zeros(0, np.int64), *(times for _, times in filter(len, links))])
    offsets = np.cumsum([0, *(len(link[0]) if len(link) else 0 for link in links)])
    parts = [pa.array((pairs >> 32).astype(np.int32)), pa.array((pairs & 0xFFFFFFFF).astype(np.int32)), pa.array(times.astype(np.int32))]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(parts, ["a", "b", "times"]))


def align_texts(docs: DataFrame, byte_level_path: str | None = None, pieces_path: str | None = None) -> DataFrame:
    """Every document, without its text, with its tokens in groups that cover the same bytes.

    Tokenizer a is a byte-level BPE (a JSON file of the tokenizers library) and
    gets the text after a space; tokenizer b is a SentencePiece model, which
    adds that space itself. Both files are read where this is called and are by
    default those in the folder that TOKENIZER_DIR names.

    Adds ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``groups`` (such as
    ``a1,a2|b1;a3|b2,b3``: ids in order) and ``links``: for each pair of ids
    that end a group together, how many ``times`` they do.

    A text that is missing or empty, or that one of the tokenizers changes, has
    no tokens. Rows are independent, and an empty table gives an empty table.
    """
    folder = lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(byte_level_path or folder(BYTE_LEVEL_FILE), encoding="utf-8") as a, open(pieces_path or folder(PIECES_FILE), "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = Aligner(*files.value)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64))
            cuts = np.flatnonzero(np.diff(sizes // SLICE_BYTES)) + 1
            for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
                part = batch.slice(start, stop - start)
                if len(part) == 0:
                    continue
                found = aligner.align(part.column("text").to_pylist(), part.column("split"))
                found["links"] = _link_lists(found["links"])
                own = part.drop_columns(["text", "split"])
                yield pa.RecordBatch.from_arrays([*own.columns, *map(pa.array, found.values())], [*own.schema.names, *found])

    text = place(docs, "text")
    rows = numbered(docs).withColumnRenamed(text, "text")
    rows = rows.withColumn("split", F.regexp_extract_all(F.concat(F.lit(" "), F.coalesce("text", F.lit(""))), F.lit("(?U)" + SPLIT), F.lit(0)))
    added = {"n_a": "long", "n_b": "long", "n_groups": "long", "groups": "string", "links": LINKS}
    schema = rows.drop("text", "split").schema
    for name, kind in added.items():
        schema = schema.add(name, kind)
    found = rows.mapInArrow(aligned, schema).withColumn(text, F.lit(None).cast("string"))
    return renamed(found, docs, **{name: F.col(name) for name in added}).drop("text")


def rate_links(aligned: DataFrame) -> DataFrame:
    """Aligned documents with how well their links agree with those of all documents.

    Replaces ``links`` by ``n_links``, ``n_best`` (links whose pair of ids is
    the most frequent one for its id of tokenizer b, ties included) and
    ``count_sum`` (the pair's number of links in all documents, summed over
    this document's links). Without links all three are 0.

    The most frequent pairs, of which there are few by definition, are looked
    up where the documents are; only the others are shuffled.
    """
    rows = numbered(aligned).withColumnRenamed(place(aligned, "links"), "links").withColumn("row", F.monotonically_increasing_id())
    rows = rows.withColumn("n_links", F.aggregate("links", F.lit(0).cast("long"), lambda total, link: total + link.times))
    rows = stored(rows, "links", compression="zstd")
    counts = rows.select(F.inline("links")).groupBy("a", "b").agg(F.sum("times").alias("n"))
    counts = stored(counts, "link-counts")
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))
    counts = counts.join(highest, "b").select("a", "b", "n", (F.col("n") == F.col("highest")).alias("best"))
    n_links = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    is_common = F.col("n") * COMMON_PAIRS >= n_links
    common = sorted(((r.a << 32) | r.b, r.n, r.best) for r in counts.where(is_common).collect())
    table = aligned.sparkSession.sparkContext.broadcast(np.array(common, np.int64).reshape(-1, 3).T)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch.column("links")
            sizes = pc.list_value_length(links).to_numpy()
            a, b, times = (column.to_numpy().astype(np.int64) for column in links.flatten().flatten())
            row = np.repeat(np.arange(len(batch)), sizes)
            total = {"n_best": np.zeros(len(batch), np.int64), "count_sum": np.zeros(len(batch), np.int64)}
            pairs, n, best = table.value
            rare = np.ones(len(row), bool)
            if len(row) and len(pairs):
                pair = (a << 32) | b
                spot = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
                rare = pairs[spot] != pair
                np.add.at(total["n_best"], row[~rare], (times * best[spot])[~rare])
                np.add.at(total["count_sum"], row[~rare], (times * n[spot])[~rare])
            offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(row[rare], minlength=len(batch)))]), pa.int32())
            left = pa.StructArray.from_arrays([pa.array(x[rare].astype(np.int32)) for x in (a, b, times)], ["a", "b", "times"])
            own = batch.drop_columns(["links"])
            added = {"links": pa.ListArray.from_arrays(offsets, left)} | {name: pa.array(values) for name, values in total.items()}
            yield pa.RecordBatch.from_arrays([*own.columns, *added.values()], [*own.schema.names, *added])

    schema = rows.drop("links").schema.add("links", LINKS)
    for name in ("n_best", "count_sum"):
        schema = schema.add(name, "long")
    rows = stored(rows.mapInArrow(look_up, schema), "rated-links", compression="zstd")
    rare = rows.select("row", F.inline("links")).join(counts.where(~is_common), ["a", "b"])
    rare = rare.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum")
    )
    rows = rows.drop("links").join(rare, "row", "left").withColumn(place(aligned, "links"), F.lit(None))
    total = lambda name, more: (F.col(name) + F.coalesce(F.col(more), F.lit(0))).cast("long")
    rated = {"n_links": F.col("n_links"), "n_best": total("n_best", "more_best"), "count_sum": total("count_sum", "more_sum")}
    return renamed(rows, aligned, **rated).drop("links")


def alignment_report(spark, data_dir: str) -> DataFrame:
    """For each document: its tokens under both tokenizers, a digest of their groups, and how its links agree with the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return rate_links(align_texts(docs).select("doc_id", "n_a", "n_b", "n_groups", "links", digest))
