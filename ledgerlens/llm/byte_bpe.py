"""Byte-level BPE encoding and decoding of whole texts.

The vocabulary is a file of ranks: a base64 byte string and its id on each
line. The tokenizers library works on characters, so every byte stands for one
printable character, and a token is a string of such characters. Decoding maps
the characters back to bytes before it reads them as UTF-8, since a character
of the text may be split between tokens.

A text is first split into pieces, which never share a token. Pieces repeat
often, so each Arrow batch encodes its distinct ones only and looks up the rest,
a slice of documents at a time.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import numbered, place, renamed

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
SLICE_PIECES = 1 << 18
KNOWN_PIECES = 1 << 18


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions from each start on, ``lengths`` of them, behind each other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class ByteBpe:
    """Encodes pieces of text to ids, and decodes ids to bytes and to places in the text."""

    def __init__(self, tokenizer, token_bytes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, known: dict) -> None:
        self._tokenizer, self._known = tokenizer, known
        self._bytes, self._starts, self._lengths = token_bytes, starts, lengths

    @staticmethod
    def parts(ranks: bytes) -> tuple:
        """What the constructor takes, from the content of a file of ranks."""
        from tokenizers import Tokenizer, models, pre_tokenizers

        ranks = [(base64.b64decode(token), int(number)) for token, number in map(bytes.split, ranks.splitlines())]
        letters = byte_characters()
        spelled = lambda token: "".join(letters[byte] for byte in token)
        known = dict(ranks)
        # Any two tokens merge whose bytes together are a token; the lowest id goes first.
        merges = [
            (spelled(token[:cut]), spelled(token[cut:]))
            for token, _ in sorted(ranks, key=lambda entry: entry[1])
            for cut in range(1, len(token))
            if token[:cut] in known and token[cut:] in known
        ]
        tokenizer = Tokenizer(models.BPE({spelled(token): number for token, number in ranks}, merges))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # All tokens behind each other, and where each starts: ids become bytes by array lookups.
        by_id = sorted((number, token) for token, number in ranks)
        token_bytes = np.frombuffer(b"".join(token for _, token in by_id), np.uint8)
        lengths = np.zeros(by_id[-1][0] + 1, np.int64)
        lengths[[number for number, _ in by_id]] = [len(token) for _, token in by_id]
        return tokenizer, token_bytes, np.cumsum(lengths) - lengths, lengths, {}

    def encode(self, pieces: pa.ListArray) -> list[np.ndarray]:
        """The ids of each text, from the pieces of each text."""
        distinct = pieces.flatten().dictionary_encode()
        names = distinct.dictionary.to_pylist()
        new = [name for name in names if name not in self._known]
        found = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
        ids_of = dict(zip(new, (np.array(x.ids, "<u4") for x in found)))
        ids = [self._known[name] if name in self._known else ids_of[name] for name in names]
        if len(self._known) < KNOWN_PIECES:
            self._known.update(ids_of)
        if not ids:
            return [np.zeros(0, "<u4")] * len(pieces)
        lengths = np.array([len(x) for x in ids])
        codes = distinct.indices.to_numpy()
        every = np.concatenate(ids)[_ranges((np.cumsum(lengths) - lengths)[codes], lengths[codes])]
        before = np.concatenate([[0], np.cumsum(lengths[codes])])
        ends = before[np.cumsum(pc.fill_null(pc.list_value_length(pieces), 0).to_numpy())]
        return np.split(every, ends[:-1])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of all tokens together; only the whole need be valid UTF-8."""
        return self._bytes[_ranges(self._starts[ids], self._lengths[ids])].tobytes()

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """For each token, the first and last character (exclusive) of the text that it has bytes of."""
        data = np.frombuffer(self.decode(ids), np.uint8)
        characters = np.cumsum((data & 0xC0) != 0x80)
        ends = np.cumsum(self._lengths[ids])
        return np.stack([characters[ends - self._lengths[ids]] - 1, characters[ends - 1]], axis=1)


def _slices(pieces: pa.ListArray) -> Iterator[tuple[int, int]]:
    """Start and length of runs of texts with about SLICE_PIECES pieces."""
    upto = np.cumsum(pc.fill_null(pc.list_value_length(pieces), 0).to_numpy())
    start = 0
    while start < len(pieces):
        stop = int(np.searchsorted(upto, (upto[start - 1] if start else 0) + SLICE_PIECES)) + 1
        yield start, min(stop, len(pieces)) - start
        start = stop


def encode_texts(docs: DataFrame, ranks_path: str | None = None, with_offsets: bool = False) -> DataFrame:
    """Every document with its token ids and the bytes that they decode to.

    Adds ``ids`` (binary: little-endian unsigned 32-bit integers), ``n_tokens``
    and ``decoded`` (binary: equal to the text in UTF-8); on request also
    ``offsets`` (binary: for each token its first and last character, as
    unsigned 32-bit integers, the last exclusive). ``ranks_path`` is
    read where this is called; by default it is the 50k file in the folder that
    TOKENIZER_DIR names.

    A missing or empty text has no tokens and decodes to nothing. Rows are
    independent, so repeated rows and an empty table need no care.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as file:
        parts = docs.sparkSession.sparkContext.broadcast(ByteBpe.parts(file.read()))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        bpe = ByteBpe(*parts.value)
        for batch in batches:
            for part in (batch.slice(*run) for run in _slices(batch.column("pieces"))):
                ids = bpe.encode(part.column("pieces"))
                columns = {
                    "ids": pa.array([x.tobytes() for x in ids], pa.binary()),
                    "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                    "decoded": pa.array([bpe.decode(x) for x in ids], pa.binary()),
                }
                if with_offsets:
                    columns["offsets"] = pa.array([bpe.offsets(x).astype("<u4").tobytes() for x in ids], pa.binary())
                own = part.drop_columns(["pieces"])
                yield pa.RecordBatch.from_arrays([*own.columns, *columns.values()], [*own.schema.names, *columns])

    text = place(docs, "text")
    pieces = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit("(?U)" + SPLIT), F.lit(0))
    rows = numbered(docs).select("*", F.col(text).isNull().alias("no_text"), pieces.alias("pieces")).drop(text)
    added = {"ids": "binary", "n_tokens": "long", "decoded": "binary"} | ({"offsets": "binary"} if with_offsets else {})
    schema = rows.drop("pieces").schema
    for name, kind in added.items():
        schema = schema.add(name, kind)
    found = rows.mapInArrow(encoded, schema)
    # The decoded bytes are the text, so the text itself need not travel.
    found = found.withColumn(text, F.when(~F.col("no_text"), F.decode("decoded", "UTF-8")))
    return renamed(found, docs, **{name: F.col(name) for name in added})


def token_report(spark, data_dir: str) -> DataFrame:
    """For each document: its number of tokens, and digests of the ids and of the text they decode to."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    digests = {"ids_sha256": F.sha2("ids", 256), "decoded_sha256": F.sha2("decoded", 256)}
    return encode_texts(docs).select("doc_id", "n_tokens", *[value.alias(name) for name, value in digests.items()])
