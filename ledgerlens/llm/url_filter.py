"""Which URLs to keep: by rules where one fits, else by how the URL looks.

Boosted trees judge URLs that no rule covers. They learn from the URLs that the
rules decide, and see lexical features only: length, depth, shares of digits,
entropy of the characters, parameters, and statistics of the host's suffix.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import lower_ascii, numbered, place, renamed, stored, text_of

# Verdicts on hosts with all their subdomains, as far as the path starts with what follows the host.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
FEATURES = ["n_chars", "depth", "digit_share", "entropy", "n_params", "n_labels", "length_in_suffix", "digits_in_suffix"]


def _fits(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    own_host = (F.col("host") == host) | F.col("host").endswith(f".{host}")
    return own_host & F.col("path").startswith(slash + path)


def _entropy(text: str) -> Column:
    """Bits for each character."""
    n = F.greatest(F.length(text), F.lit(1))
    times = F.transform(F.array_distinct(F.split(text, "")), lambda c: F.length(text) - F.length(F.replace(F.col(text), c, F.lit(""))))
    return F.aggregate(times, F.lit(0.0), lambda total, k: total - F.when(k > 0, k / n * F.log2(k / n)).otherwise(0.0))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, most: int = 20_000) -> DataFrame:
    """Every page with its ``host``, ``path``, the ``rule`` that decides it, if any, and the ``verdict``.

    The host follows the first ``://``, with A to Z in lower case, and the path
    follows the host. The longest rule that fits wins. Other URLs are allowed
    or blocked by trees fitted on at most ``most`` URLs that rules decide; if
    these share one verdict, or there are none, other URLs are allowed.

    A URL without ``://``, or a missing one, has an empty host and path. Rows
    are independent apart from the statistics, and equal URLs get one verdict.
    An empty table gives an empty table.
    """
    ends = r"://([^/?#]*)([^?#]*)"
    rows = numbered(pages).withColumn("url", text_of(place(pages, "url")))
    rows = rows.withColumn("host", lower_ascii(F.regexp_extract("url", ends, 1))).withColumn("path", F.regexp_extract("url", ends, 2))
    rule, decided = F.lit(None).cast("string"), F.lit(None).cast("string")
    for verdict, text in sorted(rules, key=lambda entry: len(entry[1])):
        rule = F.when(_fits(text), text).otherwise(rule)
        decided = F.when(_fits(text), verdict).otherwise(decided)
    rows = rows.withColumn("rule", rule).withColumn("decided", decided)
    rows = (
        rows.withColumn("n_chars", F.length("url").cast("double"))
        .withColumn("depth", F.size(F.split("path", "/", -1)).cast("double"))
        .withColumn("digit_share", F.regexp_count("url", F.lit("[0-9]")) / F.greatest(F.length("url"), F.lit(1)))
        .withColumn("entropy", _entropy("url"))
        .withColumn("n_params", F.regexp_count("url", F.lit("[?&][^=&#]*=")).cast("double"))
        .withColumn("n_labels", F.size(F.split("host", r"\.", -1)).cast("double"))
        .withColumn("suffix", F.substring_index("host", ".", -1))
    )
    rows = stored(rows, "url-features")

    # A URL is compared with the means of its suffix. The figures of a suffix itself would tell the few suffixes apart,
    # and so judge one by the rules that happen to cover it.
    suffixes = rows.groupBy("suffix").agg(F.avg("n_chars").alias("mean_chars"), F.avg("digit_share").alias("mean_digits"))
    rows = rows.join(stored(suffixes, "url-suffixes"), "suffix")
    rows = rows.withColumn("length_in_suffix", F.col("n_chars") - F.col("mean_chars"))
    rows = rows.withColumn("digits_in_suffix", F.col("digit_share") - F.col("mean_digits"))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)

    known = rows.where("decided IS NOT NULL").orderBy(F.xxhash64("url"), "url").limit(most)
    known = stored(known.select("features", (F.col("decided") == "block").cast("double").alias("label")), "url-sample")
    verdict = F.lit("allow")
    sizes = {row.label: row["count"] for row in known.groupBy("label").count().collect()}
    if len(sizes) == 2:
        # Both verdicts weigh the same, however many URLs each has.
        known = known.withColumn("weight", F.when(F.col("label") == 1, 0.5 / sizes[1.0]).otherwise(0.5 / sizes[0.0]) * sum(sizes.values()))
        trees = GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.3, seed=7, weightCol="weight").fit(known)
        rows = trees.setPredictionCol("predicted").transform(rows)
        verdict = F.when(vector_to_array("probability")[1] >= 0.5, "block").otherwise("allow")
    return renamed(rows, pages, host=F.col("host"), path=F.col("path"), rule=F.col("rule"), verdict=F.coalesce("decided", verdict))


def url_report(spark, data_dir: str) -> DataFrame:
    """For each page: its host and path, and whether a rule or its look allows or blocks it."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).drop("url")
