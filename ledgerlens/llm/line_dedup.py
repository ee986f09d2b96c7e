"""Removal of lines that many documents share, such as licences, menus and footers.

An index remembers every line key ever seen. It is kept as sorted runs in
levels: a batch of documents merge-anti-joins the runs, the keys that none of
them holds become a run of level 0, and a level that is full is compacted into
one run of the next. Each key therefore lies in one run only. Keys that were
seen before go to a tally of repeats, which is small next to the runs.

Runs are bucketed by key into as many buckets as the session has shuffle
partitions, so a batch is shuffled once and the runs not at all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import BLANKS, lower_ascii, new_folder, numbered, place, renamed, stored, text_of


def line_key(line: Column) -> Column:
    """What lines are compared by: no blanks at the ends, A to Z in lower case."""
    return lower_ascii(F.btrim(line, F.lit(BLANKS)))


class LineRuns:
    """Line keys seen so far, each with its number of documents and its largest document id."""

    def __init__(self, lines: DataFrame, runs_per_level: int = 2) -> None:
        self._spark = lines.sparkSession
        self._runs_per_level = runs_per_level
        self._buckets = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        self._levels: list[list[str]] = [[]]
        self._repeats: list[DataFrame] = []

    def _write_run(self, counts: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        writer = counts.write.bucketBy(self._buckets, "key").sortBy("key").format("parquet")
        writer.option("path", new_folder(counts, "line-run")).saveAsTable(name)
        return name

    def _runs(self) -> list[DataFrame]:
        return [self._spark.table(name) for level in self._levels for name in level]

    def add(self, lines: DataFrame) -> None:
        """Takes in one batch: a row with ``key`` and ``doc_id`` for each document that holds the line."""
        counts = lines.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
        fresh = counts
        for run in self._runs():
            fresh = fresh.join(run, "key", "left_anti")
        known = len(self._runs()) > 0
        name = self._write_run(fresh)
        if known:
            self._repeats.append(stored(counts.join(self._spark.table(name), "key", "left_anti"), "line-repeats"))
        self._levels[0].append(name)
        self._compact()

    def _compact(self) -> None:
        for depth, names in enumerate(self._levels):
            if len(names) > self._runs_per_level:
                if depth + 1 == len(self._levels):
                    self._levels.append([])
                merged = self._spark.table(names[0])
                for name in names[1:]:
                    merged = merged.unionByName(self._spark.table(name))
                self._levels[depth + 1].append(self._write_run(merged.repartition(self._buckets, "key")))
                for name in names:
                    self._spark.sql(f"DROP TABLE {name}")
                names.clear()

    def shared(self, min_docs: int) -> DataFrame:
        """Keys that at least ``min_docs`` documents hold, with the largest document id."""
        found = None
        again = None
        for part in self._repeats:
            again = part if again is None else again.unionByName(part)
        if again is not None:
            again = stored(
                again.groupBy("key").agg(F.sum("n_docs").alias("n_more"), F.max("last_doc").alias("last_more")),
                "line-repeats",
            )
        for run in self._runs():
            total, last = F.col("n_docs"), F.col("last_doc")
            if again is not None:
                run = run.join(again, "key", "left")
                total, last = total + F.coalesce("n_more", F.lit(0)), F.greatest("last_doc", "last_more")
            part = run.where(total >= min_docs).select("key", last.alias("last_doc"))
            found = part if found is None else found.unionByName(part)
        return found


def drop_shared_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 4) -> DataFrame:
    """Every document without the lines that at least ``min_docs`` documents hold.

    The document with the largest id keeps its copies of such a line. Lines
    whose key has fewer than ``min_chars`` characters always stay. ``text`` is
    replaced by the lines that stay; ``n_lines`` and ``n_dropped`` count the
    lines before and the lines taken out. All other columns pass through.

    A missing or empty text has one empty line. Each row counts as a document;
    rows that share the largest id all keep the line, and a missing id is less
    than any other. An empty table gives an empty table.
    """
    rows = numbered(docs).withColumn("doc_id", F.col(place(docs, "doc_id"))).withColumn("text", text_of(place(docs, "text")))
    rows = rows.withColumn("version", F.xxhash64("text"))
    keys = F.transform(F.split("text", "\n", -1), line_key)
    long_keys = F.transform(keys, lambda key: F.when(F.length(key) >= min_chars, F.unhex(F.md5(key))))
    batch = F.pmod(F.xxhash64("doc_id", "version"), F.lit(batches)).cast("int")
    hashed = stored(rows.select("doc_id", "version", long_keys.alias("keys"), batch.alias("batch")), "line-keys", "batch")

    index = LineRuns(hashed)
    for number in range(batches):
        distinct_keys = F.explode(F.array_distinct("keys")).alias("key")
        index.add(hashed.where(F.col("batch") == number).select("doc_id", distinct_keys).where("key IS NOT NULL"))
    shared = stored(index.shared(min_docs), "shared-lines")

    gone = (
        hashed.select("doc_id", "version", F.posexplode("keys").alias("position", "key"))
        .join(shared, "key")
        .where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
        .groupBy(F.col("doc_id").alias("of_doc"), F.col("version").alias("of_version"))
        .agg(F.collect_set("position").alias("gone"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("version") == F.col("of_version"))
    split = rows.join(gone, same, "left").withColumn("lines", F.split("text", "\n", -1))
    n_lines = F.size("lines")
    staying = F.array_except(F.sequence(F.lit(0), n_lines - 1), "gone")
    kept = F.array_join(F.transform(staying, lambda i: F.get("lines", i)), "\n")
    return renamed(
        split,
        docs,
        text=F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept),
        n_lines=n_lines.cast("long"),
        n_dropped=F.coalesce(F.size("gone"), F.lit(0)).cast("long"),
    )


def line_report(spark, data_dir: str) -> DataFrame:
    """For each document: its lines, how many of them other documents make redundant, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    kept = drop_shared_lines(docs.select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
