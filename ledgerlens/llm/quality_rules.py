"""Rule-based quality filtering in which no single rule decides.

Each rule looks at one measure of a text and votes good or bad, or abstains.
How far a rule can be trusted is estimated from the whole corpus without any
labels: expectation-maximisation alternates between the probability that each
text is good and each rule's voting habits on good and on bad texts. A text
stays when its posterior probability of being good is at least one half.

Texts with the same votes are alike to the model, so it is fitted on counts of
vote patterns. There are at most 3 to the power of the number of rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import WORD, numbered, place, renamed, stored, text_of, windows, words

WINDOW = 5

# What each rule measures: it votes good within the first range, bad outside the second, and abstains in between.
RULES = {
    "symbols_per_word": ((0.0, 0.02), (0.0, 0.2)),
    "share_of_words_with_letters": ((0.95, 1.0), (0.8, 1.0)),
    "share_of_words_before_punctuation": ((0.04, 0.4), (0.02, 0.6)),
    "share_of_short_words": ((0.15, 0.6), (0.1, 0.8)),
    "share_of_capitals": ((0.0, 0.1), (0.0, 0.3)),
    "exclamation_marks_per_word": ((0.0, 0.05), (0.0, 0.3)),
    "repeated_line_share": ((0.0, 0.05), (0.0, 0.3)),
    "letters_per_word": ((3.0, 10.0), (2.0, 12.0)),
}


# What is believed of any rule at first: how often it votes bad or good on good texts, and on bad ones.
# It counts as much as a twentieth of all texts. Without it, junk of a kind that one rule alone knows would pass for good.
BELIEF = {-1: (0.01, 0.3), 1: (0.7, 0.4)}
BELIEF_SHARE = 0.05


def _measured(rows: DataFrame) -> DataFrame:
    """Adds the counts that the rules use, from the column ``text``."""
    count = lambda pattern: F.regexp_count("text", F.lit(pattern)).cast("long")
    # Windows that occur twice stand next to each other once sorted by hash.
    in_order = F.sort_array(F.transform("windows", lambda window, at: F.struct(window.alias("window"), at.alias("at"))))
    is_twin = lambda entry, i: (entry.window == F.get("ordered", i - 1).window) | (entry.window == F.get("ordered", i + 1).window)
    starts = F.sort_array(F.transform(F.filter("ordered", is_twin), lambda entry: entry["at"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda seen, at: F.struct(
            (seen.words + at + WINDOW - F.greatest(seen.end, at)).alias("words"), (at + WINDOW).alias("end")
        ),
        lambda seen: seen.words,
    )
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD))
    return (
        rows.withColumn("words", words(F.col("text")))
        .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
        .withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumn("windows", windows("hashes", WINDOW))
        .withColumn("n_words", F.size("hashes").cast("long"))
        .withColumn("ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), in_order))
        .withColumn("n_repeat_words", F.when(F.col("ordered").isNull(), 0).otherwise(covered).cast("long"))
        .withColumn("lines", lines)
        .withColumn("n_lines", F.size("lines"))
        .withColumn("n_dup_lines", (F.col("n_lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .withColumn("n_letter_words", F.size(F.filter("words", lambda word: word.rlike(r"\p{L}"))))
        .withColumn("n_ended_words", F.size(F.filter("words", lambda word: F.right(word, F.lit(1)).isin(*".,;:!?"))))
        .withColumn("n_short_words", F.size(F.filter("words", lambda word: F.length(word) <= 3)))
        .withColumn("n_symbols", count("[#*$%&|<>]"))
        .withColumn("n_capitals", count(r"\p{Lu}"))
        .withColumn("n_exclamations", count("!"))
        .drop("words", "hashes", "windows", "ordered", "lines")
    )


def _votes() -> dict[str, Column]:
    """1 for good, -1 for bad and 0 for no opinion, by rule."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    values = {
        "symbols_per_word": share("n_symbols", "n_words"),
        "share_of_words_with_letters": share("n_letter_words", "n_words"),
        "share_of_words_before_punctuation": share("n_ended_words", "n_words"),
        "share_of_short_words": share("n_short_words", "n_words"),
        "share_of_capitals": share("n_capitals", "word_chars"),
        "exclamation_marks_per_word": share("n_exclamations", "n_words"),
        "repeated_line_share": share("n_dup_lines", "n_lines"),
        "letters_per_word": share("word_chars", "n_words"),
    }
    return {
        name: F.when(values[name].between(*good), 1).when(~values[name].between(*not_bad), -1).otherwise(0)
        for name, (good, not_bad) in RULES.items()
    }


def fit_votes(
    patterns: dict[tuple[int, ...], int], good_share: float = 0.8, rounds: int = 100
) -> tuple[float, list[dict[int, float]]]:
    """The log-odds of a good text before any vote, and for each rule what each vote adds to them.

    ``good_share`` is the expected share of good texts: what holds for a text on which all rules abstain.
    ``patterns`` counts the texts with each combination of votes. Starts from
    the belief that a text is bad, with probability 0.9, if a rule condemns it
    that does not condemn the most common kind of text.
    """
    n_rules = len(next(iter(patterns), ()))
    usual = max(patterns, key=lambda votes: (patterns[votes], -sum(votes), votes), default=())
    good = {votes: 0.1 if any(vote < 0 <= other for vote, other in zip(votes, usual)) else 0.9 for votes in patterns}
    belief = BELIEF_SHARE * sum(patterns.values())
    prior, weights = math.log(good_share / (1 - good_share)), [{-1: 0.0, 0: 0.0, 1: 0.0} for _ in range(n_rules)]
    for _ in range(rounds):
        n_good = sum(n * good[votes] for votes, n in patterns.items())
        n_bad = sum(patterns.values()) - n_good
        for rule in range(n_rules):
            for vote in (-1, 1):
                voted = [(n, good[votes]) for votes, n in patterns.items() if votes[rule] == vote]
                on_good = (sum(n * p for n, p in voted) + BELIEF[vote][0] * belief) / (n_good + belief)
                on_bad = (sum(n * (1 - p) for n, p in voted) + BELIEF[vote][1] * belief) / (n_bad + belief)
                # A vote may come to count for nothing, but never for its opposite.
                weights[rule][vote] = vote * max(0.0, vote * math.log(on_good / on_bad))
        for votes in patterns:
            odds = prior + sum(weights[rule][vote] for rule, vote in enumerate(votes))
            good[votes] = 1 / (1 + math.exp(-max(-700.0, min(700.0, odds))))
    return prior, weights


def judge_quality(
    docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20, with_text: bool = True
) -> DataFrame:
    """Every document with its measures and whether it stays.

    Adds ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that repeat an earlier line),
    ``n_repeat_words`` (words inside five-word runs that the text holds more
    than once), ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them repeated), ``p_good`` (the rules' posterior
    probability) and ``kept``.

    A missing or empty text has no words, fails and goes. Repeated rows share
    their verdict. An empty table gives an empty table.
    """
    text = place(docs, "text")
    rows = _measured(numbered(docs).withColumn("text", text_of(text))).drop("text")
    rows = stored(rows if with_text else rows.drop(text), "text-measures")
    repeats = F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent
    rows = rows.withColumn("base_failed", (F.col("n_words") < min_words) | repeats)
    votes = _votes()
    # Texts that fail outright are decided, so the rules are judged by the others.
    counts = rows.where(~F.col("base_failed")).groupBy(*[vote.alias(name) for name, vote in votes.items()]).count().collect()
    prior, weights = fit_votes({tuple(r)[:-1]: r["count"] for r in counts})
    odds = F.lit(prior)
    for vote, weight in zip(votes.values(), weights):
        odds = odds + F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(0.0)
    rows = rows.withColumn("p_good", 1 / (1 + F.exp(-odds)))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "p_good"]
    if not with_text:
        rows = rows.withColumn(text, F.lit(None).cast("string"))
    kept = ~F.col("base_failed") & (F.col("p_good") >= 0.5)
    return renamed(rows, docs, **{name: F.col(name) for name in names}, kept=kept)


def quality_rule_report(spark, data_dir: str) -> DataFrame:
    """For each document: its measures, whether it fails outright, and whether it stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return judge_quality(docs.select("doc_id", "text"), with_text=False).drop("text")
