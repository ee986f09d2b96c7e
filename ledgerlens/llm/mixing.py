"""Mixing of sources to target weights, measured in words.

Each source has a budget of words. Whole passes over the source come first;
what is left of the budget goes to a weighted sample without replacement
(Efraimidis and Spirakis): every document draws an exponential key divided by
its quality weight, and documents are taken in the order of their keys until
the running sum of their sizes reaches the budget. Keys derive from the
document itself, so reruns agree.

The running sum is distributed: documents fall into key ranges, a small table
of range totals gives each range its starting sum, and only documents of one
range and source are summed in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import WORD, numbered, place, renamed, stored, text_of


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """Adds ``target`` and ``turn`` (a number) to rows of ``source`` and ``source_size``.

    The sources, by code point with a missing one last, take the ``weights`` in
    turn and share the total size. A target stops at ``most_repeats`` times the
    source's size; the excess goes to the others by weight until none is above.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("turn", F.lit(len(weights))))
    rows = sizes.withColumn("turn", turn).withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most_repeats))
    # Sources in the order in which rising shares reach their limits: one is capped if its limit is below
    # its share of what the sources before it leave. The first that is not capped sets everyone's rate.
    before = Window.orderBy(F.col("most") / F.col("weight"), "turn").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("rate", left / weight_left).withColumn("capped", F.col("most") <= F.col("rate") * F.col("weight"))
    rate = F.max(F.when(~F.col("capped"), F.col("rate"))).over(everything)
    target = F.when(F.col("capped"), F.col("most")).otherwise(rate * F.col("weight"))
    return rows.select("source", "source_size", "turn", target.alias("target"))


def _draw(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Also draws the first documents of each source, by key, that fit its ``budget`` together."""
    rows = rows.join(budgets, "turn").withColumn("offer", F.when(~F.col("drawn") & (F.col("size") <= F.col("budget")), F.col("size")))
    # One column names the source and key range: a source's rows must not meet in one task.
    earlier = Window.partitionBy("turn").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("cell").agg(F.max("turn").alias("turn"), F.sum("offer").alias("offered"))
    starts = starts.select("cell", F.coalesce(F.sum("offered").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("cell").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    fits = F.col("before") + F.sum("offer").over(so_far) <= F.col("budget")
    rows = rows.join(starts, "cell").withColumn("fits", F.col("offer").isNotNull() & F.coalesce(fits, F.lit(False)))
    return rows.withColumn("drawn", F.col("drawn") | F.col("fits")).drop("budget", "offer", "before", "fits")


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most_repeats: int = 3,
    quality: Column | None = None,
    seed: int = 7,
) -> DataFrame:
    """For each row of ``docs``, the words that the mix takes from it, repeats counted.

    Returns ``doc_id``, ``draw`` (identifies the row's id and text), ``size``
    (words of the text), ``source_size`` and ``target`` (words of its source in
    the input and in the mix) and ``taken``, a multiple of ``size``. ``quality``
    is the weight of a row in the draw, between 0 and 1; by default the share
    of characters that are neither symbols nor capitals. The first document
    that exceeds what is left of a budget ends a pass, and smaller documents
    after it fill the gap in the next, until none fits.

    A missing text has size 0, and texts without words are never taken. Rows
    without a source form a source. Repeated rows are drawn one after the
    other. An empty table gives an empty table.
    """
    text = text_of("text")
    if quality is None:
        quality = 1 - F.regexp_count(text, F.lit(r"[#*$%&|<>!\p{Lu}]")) / F.greatest(F.length(text), F.lit(1))
    draw = _draw_of(F.col("doc_id"), text, seed)
    uniform = (F.shiftrightunsigned(draw, 11) + 0.5) / float(1 << 53)
    rows = docs.select(
        "doc_id",
        "source",
        draw.alias("draw"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        (-F.log(uniform) / F.greatest(quality, F.lit(1e-3))).alias("key"),
    )
    rows = stored(rows, "mix-sizes")
    # As many key ranges as rows in a range, so neither a range nor the table of ranges outgrows a task.
    ranges = math.isqrt(rows.count()) + 1
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    plan = stored(source_targets(sizes, weights, most_repeats).withColumn("whole", whole), "mix-targets")
    plan = plan.withColumnRenamed("source", "of_source")

    budget = F.col("target") - F.col("whole") * F.col("source_size")
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("of_source"))).drop("source", "of_source")
    key_range = F.least(F.floor((1 - F.exp(-F.col("key"))) * ranges), F.lit(ranges - 1))
    rows = rows.withColumn("cell", F.col("turn").cast("long") * ranges + key_range).withColumn("drawn", F.lit(False))
    budgets = plan.select("turn", budget.alias("budget"))
    some_fit = True
    while some_fit:
        rows = stored(_draw(rows, budgets), "mix-pass")
        spent = F.coalesce(F.sum(F.when(F.col("drawn"), F.col("size"))), F.lit(0))
        smallest = F.min(F.when(~F.col("drawn") & (F.col("size") > 0), F.col("size")))
        left = stored(rows.groupBy("turn").agg((F.max(budget) - spent).alias("budget"), smallest.alias("smallest")), "mix-budgets")
        budgets, some_fit = left.drop("smallest"), not left.where("smallest <= budget").isEmpty()
    times = F.col("whole") + F.col("drawn").cast("long")
    return rows.select("doc_id", "draw", "size", "source_size", "target", (times * F.col("size")).alias("taken"))


def _draw_of(doc_id: Column, text: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), doc_id, text)


def mix_sources(docs: DataFrame, seed: int = 7, **options) -> DataFrame:
    """The mix itself: each document as many times as ``plan_mix`` takes it, with its own columns.

    Repeated rows share a decision: that of the one taken most often.
    """
    plan = plan_mix(docs.select("doc_id", "text", "source"), seed=seed, **options)
    times = plan.where("taken > 0").groupBy("doc_id", "draw").agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("times"))
    doc_id, text = F.col(place(docs, "doc_id")), text_of(place(docs, "text"))
    rows = numbered(docs).withColumn("own_draw", _draw_of(doc_id, text, seed))
    rows = rows.join(times, (F.col("own_draw") == F.col("draw")) & doc_id.eqNullSafe(F.col("doc_id")))
    return renamed(rows.withColumn("time", F.explode(F.sequence(F.lit(1), F.col("times")))), docs)


def mix_report(spark, data_dir: str) -> DataFrame:
    """For each document: its size, its source's size and target, and the words that the mix takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return plan_mix(docs.select("doc_id", "text", "source")).drop("draw")
