"""Log-probability of texts under a smoothed n-gram model of the corpus itself.

A text is scored by a weighted automaton. Its states are the contexts that the
model knows, and a word leads from a context along an arc that carries the
word's log-probability. Where there is none, a failure arc leads to the next
shorter context at a cost. One pass over the text from left to right adds up
what lies on the way.

The model grows with the corpus, so no task holds all of it. The texts form
blocks of bounded size, and each block gets the n-grams that occur in it:

* every block sends its distinct n-grams with their counts to the tasks that
  add them up, each of which has a range of n-gram hashes;
* these send back how often other blocks have each n-gram;
* each block builds the part of the automaton that its texts can reach.

Probabilities are smoothed by Bayes' rule with a Dirichlet prior, which needs
only the counts of an n-gram and of its context:
``p(w | context) = (count(context w) + prior * p(w | shorter context)) / (count(context) + prior)``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import numbered, place, renamed, stored

END = b" "  # no word, since words hold no blanks
BLOCK_BYTES = 4_000_000
PART_WORDS = 500


def packed(numbers: np.ndarray) -> bytes:
    """Unsigned 64-bit numbers, all their highest bytes first: long runs of zeros, which compress well."""
    return np.ascontiguousarray(numbers, "<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _mixed(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    value = context * np.uint64(0x9E3779B97F4A7C15) + word
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(32))


@dataclass
class Grams:
    """The distinct n-grams of one length in some texts."""

    keys: np.ndarray  # their hashes, sorted
    at: np.ndarray  # where each occurs first
    number: np.ndarray  # for each place, the number of the n-gram that ends there; -1 if it would start in another text
    counts: np.ndarray  # how often each occurs in training texts


class Texts:
    """At least one text as numbered words, each text with an end behind it, and their n-grams."""

    def __init__(self, texts: list[str | None], training: np.ndarray, order: int) -> None:
        numbers: dict[bytes, int] = {}
        words = []
        for text in texts:
            own = (text or "").encode().lower().split()
            own.append(END)
            words.append(np.array([numbers.setdefault(word, len(numbers)) for word in own]))
        self.codes, self.n_words = np.concatenate(words), len(numbers)
        self.lengths = lengths = np.array([len(own) for own in words])
        self.starts = np.cumsum(lengths) - lengths
        place_in_text = np.arange(len(self.codes)) - np.repeat(self.starts, lengths)
        weights = np.repeat(np.asarray(training, np.float64), lengths)
        hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in numbers], np.uint64)
        by_hash = np.argsort(hashes)
        rank = np.empty_like(by_hash)
        rank[by_hash] = np.arange(len(by_hash))
        # Words are numbered as they appear, so each new maximum is a word's first place.
        first = np.flatnonzero(np.diff(np.maximum.accumulate(self.codes), prepend=-1))
        self.grams = [Grams(hashes[by_hash], first[by_hash], rank[self.codes], np.bincount(self.codes, weights, len(hashes))[by_hash])]
        word_hash = ends_here = hashes[self.codes]
        for length in range(2, order + 1):
            ends_here = _mixed(np.roll(ends_here, 1), word_hash)
            inside = np.flatnonzero(place_in_text >= length - 1)
            keys, at, which = np.unique(ends_here[inside], return_index=True, return_inverse=True)
            number = np.full(len(ends_here), -1)
            number[inside] = which
            self.grams.append(Grams(keys, inside[at], number, np.bincount(which, weights[inside], len(keys))))


class BackoffAutomaton:
    """The part of the model that some texts can reach.

    State 0 is the empty context. It has an arc for every word of the texts, so
    following failure arcs always ends.
    """

    def __init__(self, texts: Texts, n_tokens: int, n_words: int, prior: float) -> None:
        first = texts.grams[0]
        known = first.counts > 0
        self._n_words = texts.n_words
        chances = (first.counts + 0.1) / (n_tokens + 0.1 * (n_words + 1))
        #: By place in the texts: the logarithm of the word's own probability, and whether training texts have it.
        self.alone, self.is_known = np.log10(chances)[first.number], known[first.number]
        states = np.where(known, np.cumsum(known), 0)
        n_states = 1 + int(known.sum())
        fail, cost = [np.zeros(n_states, np.int64)], [np.zeros(1), np.log10(prior / (first.counts[known] + prior))]
        keys, targets, logs = [texts.codes[first.at]], [states if len(texts.grams) > 1 else np.zeros_like(states)], [np.log10(chances)]
        shorter = first
        for length, grams in enumerate(texts.grams[1:], 2):
            context, suffix = shorter.number[grams.at - 1], shorter.number[grams.at]
            chances = (grams.counts + prior * chances[suffix]) / (shorter.counts[context] + prior)
            known = grams.counts > 0
            own = np.where(known, n_states - 1 + np.cumsum(known), 0)
            keys.append((states[context] * self._n_words + texts.codes[grams.at])[known])
            logs.append(np.log10(chances[known]))
            if length == len(texts.grams):
                targets.append(states[suffix][known])
            else:
                targets.append(own[known])
                fail.append(states[suffix][known])
                cost.append(np.log10(prior / (grams.counts[known] + prior)))
                n_states += int(known.sum())
            states, shorter = own, grams
        self._fail, self._cost = np.concatenate(fail), np.concatenate(cost)
        by_key = np.argsort(keys := np.concatenate(keys))
        self._arcs, self._targets, self._logs = keys[by_key], np.concatenate(targets)[by_key], np.concatenate(logs)[by_key]
        self._memory = len(texts.grams) - 1

    def read(self, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From each state, the state after one more word, and the logarithm of that word's probability."""
        states, logs, waiting = states.copy(), np.zeros(len(states)), np.arange(len(states))
        while len(waiting):
            keys = states[waiting] * self._n_words + words[waiting]
            arcs = np.minimum(np.searchsorted(self._arcs, keys), len(self._arcs) - 1)
            found = self._arcs[arcs] == keys
            logs[waiting[found]] += self._logs[arcs[found]]
            states[waiting[found]] = self._targets[arcs[found]]
            waiting = waiting[~found]
            logs[waiting] += self._cost[states[waiting]]
            states[waiting] = self._fail[states[waiting]]
        return states, logs

    def score(self, texts: Texts) -> np.ndarray:
        """The logarithm (base 10) of the probability of each text.

        Reads all texts side by side, long ones in parts. A state depends on
        the last few words only, so a part first reads those before it.
        """
        n_parts = -(-texts.lengths // PART_WORDS)
        text = np.repeat(np.arange(len(n_parts)), n_parts)
        first = texts.starts[text]
        start = first + PART_WORDS * (np.arange(len(text)) - np.repeat(np.cumsum(n_parts) - n_parts, n_parts))
        end = np.minimum(start + PART_WORDS, first + texts.lengths[text])
        states, totals = np.zeros(len(text), np.int64), np.zeros(len(text))
        for step in range(-self._memory, PART_WORDS):
            reading = np.flatnonzero((start + step >= first) & (start + step < end))
            states[reading], logs = self.read(states[reading], texts.codes[start[reading] + step])
            if step >= 0:
                totals[reading] += logs
        return np.bincount(text, totals)


def _to_bytes(rows: list[pa.RecordBatch]) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(pa.Table.from_batches(rows).combine_chunks())
    return sink.getvalue().to_pybytes()


def _from_bytes(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def score_texts(docs: DataFrame, training: Column, order: int = 2, prior: float = 5.0) -> DataFrame:
    """Every document, without its text, with its log-probability under a model of the training documents.

    ``training`` is a condition on the documents. Words are runs of characters
    other than blanks, with A to Z in lower case; the end of a text counts as
    one more token. Adds ``n_tokens``, ``n_known`` (tokens that occur in
    training texts), ``train_tokens`` (all tokens of these), ``base_score``
    (each word on its own, 0.1 added to its count) and ``score`` (in the
    context of up to ``order - 1`` words before it), both to base 10.

    A missing text counts as empty and has its end only, and a missing
    condition as false. Repeated rows each count and get the same score.
    Without training documents all tokens are equally unlikely. An empty table
    gives an empty table.
    """
    text = place(docs, "text")
    rows = docs.select("*", F.coalesce(training, F.lit(False)).alias("training"))
    rows = rows.toDF(*numbered(docs).columns, "training").withColumnRenamed(text, "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, size = TaskContext.get().partitionId() << 32, [], 0
        block = lambda: pa.RecordBatch.from_pydict({"block": pa.array([number], pa.int64()), "rows": pa.array([_to_bytes(parts)], pa.binary())})
        for batch in batches:
            upto = size + np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64))
            start = 0
            while start < len(batch):
                stop = min(len(batch), int(np.searchsorted(upto, BLOCK_BYTES)) + 1)
                parts.append(batch.slice(start, stop - start))
                size = int(upto[stop - 1])
                if size >= BLOCK_BYTES:
                    yield block()
                    number, parts, size, upto = number + 1, [], 0, upto - size
                start = stop
        if parts:
            yield block()

    blocks = stored(rows.mapInArrow(cut, "block long, rows binary"), "text-blocks")
    n_ranges = blocks.count() or 1

    def texts_of(data: bytes) -> tuple[pa.Table, Texts]:
        block = _from_bytes(data)
        return block.drop_columns(["text", "training"]), Texts(block["text"].to_pylist(), block["training"].to_numpy(), order)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, data in ((n.as_py(), data.as_py()) for batch in batches for n, data in zip(*batch.columns)):
            for length, grams in enumerate(texts_of(data)[1].grams):
                ranges = ((grams.keys >> np.uint64(32)) * np.uint64(n_ranges)) >> np.uint64(32)
                found, starts = np.unique(ranges, return_index=True)
                parts = list(zip(starts, [*starts[1:], len(grams.keys)]))
                yield pa.RecordBatch.from_pydict({
                    "range": pa.array(found.astype(np.int64) + length * n_ranges),
                    "block": pa.array([number] * len(parts), pa.int64()),
                    "keys": pa.array([packed(np.diff(grams.keys[a:b], prepend=np.uint64(0))) for a, b in parts], pa.binary()),
                    "counts": pa.array([packed(grams.counts[a:b]) for a, b in parts], pa.binary()),
                })

    def add_up(asked: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpacked(part), dtype=np.uint64) for part in asked["keys"].to_pylist()]
        counts = np.concatenate([unpacked(part) for part in asked["counts"].to_pylist()])
        distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(which, counts)
        others = np.split(totals[which] - counts, np.cumsum([len(part) for part in keys])[:-1])
        are_words = asked["range"][0].as_py() < n_ranges
        first_only = lambda value: pa.array([int(value) * are_words] + [0] * (len(keys) - 1), pa.int64())
        added = [pa.array([packed(part) for part in others], pa.binary()), first_only(totals.sum()), first_only((totals > 0).sum())]
        return pa.table([asked["range"], asked["block"], *added], names=["range", "block", "others", "n_tokens", "n_words"])

    asked = blocks.mapInArrow(ask, "range long, block long, keys binary, counts binary")
    answers = asked.groupBy("range").applyInArrow(add_up, "range long, block long, others binary, n_tokens long, n_words long")
    answers = stored(answers, "ngram-counts")
    size = answers.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("tokens"), F.coalesce(F.sum("n_words"), F.lit(0)).alias("words")).first()
    n_tokens, n_words = size.tokens, size.words

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        kept, texts = texts_of(block["rows"][0].as_py())
        # In the order in which the block has asked: by length, then by hash.
        others = np.concatenate([unpacked(part) for part in answers.sort_by("range")["others"].to_pylist()])
        for grams in texts.grams:
            grams.counts = grams.counts + others[: len(grams.keys)]
            others = others[len(grams.keys) :]
        model = BackoffAutomaton(texts, n_tokens, n_words, prior)
        added = {
            "n_tokens": pa.array(texts.lengths, pa.int64()),
            "n_known": pa.array(np.add.reduceat(model.is_known.astype(np.int64), texts.starts)),
            "base_score": pa.array(np.add.reduceat(model.alone, texts.starts)),
            "score": pa.array(model.score(texts)),
        }
        return pa.table([*kept.columns, *added.values()], names=[*kept.column_names, *added])

    schema = rows.drop("text", "training").schema
    for name, kind in {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}.items():
        schema = schema.add(name, kind)
    answers = answers.select("range", "block", "others")
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
    values = {name: F.col(name) for name in ("n_tokens", "n_known", "base_score", "score")}
    scored = scored.withColumn(text, F.lit(None).cast("string"))
    return renamed(scored, docs, train_tokens=F.lit(n_tokens).cast("long"), **values).drop("text")


def is_held_out(doc_id: str) -> Column:
    """Whether a document belongs to the tenth of all documents that the model does not learn from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 10 == 0


def probability_report(spark, data_dir: str) -> DataFrame:
    """For each document: whether it was held out, and its log-probability word by word and in context."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_texts(docs, ~is_held_out("doc_id"))
    return scored.withColumn("held_out", is_held_out("doc_id"))
