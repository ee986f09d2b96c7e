"""Credentials in texts: known forms by pattern, unknown ones by how random they look.

Two character Markov models, one of random strings and one of ordinary words,
score long tokens by the logarithm of their likelihood ratio. The secrets that
the patterns find are the labelled sample of random strings, and words of the
same texts are the sample of ordinary ones.
"""

from __future__ import annotations

import math
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import WORD, numbered, place, renamed, stored, text_of

# Each kind of known secret: its pattern and the group and least length that make it one.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN = {"assign": (ASSIGN, 2, 6), "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]{24,}", 0, 24)}
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
CHARACTERS = ascii_letters + digits
STATES = len(CHARACTERS) + 1


def _spans(text: Column, pattern: str) -> Column:
    """Matches from left to right as (start, end, match), in code points; the end is exclusive."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # What lies between the matches gives their places.
    pieces = F.slice(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match")), 1, F.size(matches))
    step = lambda seen, piece: F.struct(
        (seen.at + F.length(piece.gap) + F.length(piece.match)).alias("at"),
        F.concat(
            seen.found,
            F.array(
                F.struct(
                    (seen.at + F.length(piece.gap)).alias("start"),
                    (seen.at + F.length(piece.gap) + F.length(piece.match)).alias("end"),
                    piece.match.alias("match"),
                )
            ),
        ).alias("found"),
    )
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda seen: seen.found)
    return F.when(text.rlike(pattern), found).otherwise(none)


def _known_spans(text: Column, number: int, kind: str) -> Column:
    """The secrets of one kind, with what to learn from as ``token``."""
    pattern, group, least = KNOWN[kind]
    secret = lambda span: F.regexp_extract(span.match, pattern, group)
    return F.transform(
        F.filter(_spans(text, pattern), lambda span: F.length(secret(span)) >= least),
        lambda span: F.struct(
            span.start.alias("start"), F.lit(number).alias("kind_no"), span.end.alias("end"), F.lit(kind).alias("kind"), secret(span).alias("token")
        ),
    )


def _pairs(token: Column) -> Column:
    """The number of each pair of neighbouring characters; all but letters and digits are one character."""
    states = F.transform(F.split(token, ""), lambda c: F.when(c == "", 0).otherwise(F.instr(F.lit(CHARACTERS), c)))
    n = F.greatest(F.size(states) - 1, F.lit(0))
    return F.zip_with(F.slice(states, 1, n), F.slice(states, 2, n), lambda first, second: first * STATES + second)


def _pair_counts(tokens: DataFrame) -> dict[int, int]:
    """At most one entry for each pair of characters."""
    pairs = tokens.select(F.explode(_pairs(F.col("token"))).alias("pair"))
    return {row.pair: row["count"] for row in pairs.groupBy("pair").count().collect()}


def fit_ratios(random: dict[int, int], ordinary: dict[int, int]) -> list[float]:
    """For each pair, the log-ratio of its second character's probability after the first, random to ordinary."""

    def chances(counts: dict[int, int]) -> list[float]:
        # Rare pairs fall back on how often the second character follows anything.
        total = sum(counts.values()) + STATES
        alone = [(sum(counts.get(first * STATES + second, 0) for first in range(STATES)) + 1) / total for second in range(STATES)]
        after = [sum(counts.get(first * STATES + second, 0) for second in range(STATES)) for first in range(STATES)]
        return [
            (counts.get(pair, 0) + 5 * alone[pair % STATES]) / (after[pair // STATES] + 5) for pair in range(STATES * STATES)
        ]

    return [math.log(a / b) for a, b in zip(chances(random), chances(ordinary))]


def find_secrets(docs: DataFrame, most_texts: int = 2000, least_ratio: float = 0.5) -> DataFrame:
    """Every document without its text, with the places of secrets in it.

    Adds ``known`` and ``suspected``: arrays of (start, kind_no, end, kind) in
    order, in code points with the end exclusive. Suspected secrets are tokens
    of 20 or more characters that overlap no known one and whose log-likelihood
    ratio is above ``least_ratio`` for each character. The models learn from
    all known secrets and from the words of about ``most_texts`` texts.

    A missing text has none, and rows are independent. Without any known secret
    nothing is suspected. An empty table gives an empty table.
    """
    text = place(docs, "text")
    rows = numbered(docs).withColumn("text", text_of(text)).drop(text)
    spans = [_known_spans(F.col("text"), number, kind) for number, kind in enumerate(KNOWN)]
    found = rows.select(*rows.drop("text").columns, F.concat(*spans).alias("known"), _spans(F.col("text"), TOKEN).alias("tokens"))
    found = stored(found, "secret-spans")

    random = _pair_counts(found.select(F.explode("known.token").alias("token")))
    # By hash and not by order, so that the texts stay where they are.
    share = F.lit(most_texts / max(found.count(), 1) * 1_000_000)
    texts = rows.select("text").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share)
    words = texts.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("token"))
    ratios = fit_ratios(random, _pair_counts(words.where(F.length("token").between(4, 19)))) if random else [0.0] * STATES**2
    table = F.split(F.lit(",".join(f"{ratio:.4f}" for ratio in ratios)), ",").cast("array<double>")
    ratio = lambda token: F.aggregate(_pairs(token), F.lit(0.0), lambda total, pair: total + F.get(table, pair)) / (F.length(token) - 1)

    apart = lambda token: ~F.exists("known", lambda span: (span.start < token.end) & (token.start < span.end))
    suspected = F.transform(
        F.filter("tokens", lambda token: apart(token) & (ratio(token.match) > least_ratio)),
        lambda token: F.struct(token.start.alias("start"), F.lit(len(KNOWN)).alias("kind_no"), token.end.alias("end"), F.lit("random").alias("kind")),
    )
    plain = F.transform("known", lambda span: F.struct(span.start, span.kind_no, span.end, span.kind))
    span_type = "array<struct<start:int,kind_no:int,end:int,kind:string>>"
    found = found.withColumn(text, F.lit(None).cast("string"))
    marked = renamed(found, docs, known=F.sort_array(plain.cast(span_type)), suspected=F.sort_array(suspected.cast(span_type)))
    return marked.drop("text")


def listed(spans: Column) -> Column:
    """The spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)), ",")


def secret_report(spark, data_dir: str) -> DataFrame:
    """For each document: how many secrets of each known kind it holds, and where all its secrets are."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    count = lambda kind: F.size(F.filter("known", lambda span: span.kind == kind)).cast("long")
    return find_secrets(docs).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KNOWN],
        F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
        listed(F.sort_array(F.concat("known", "suspected"))).alias("spans"),
    )
