import re
from collections import Counter

from ledgerlens.llm.quality_rules import fit_votes, judge_quality
from tests.llm.rows import SCHEMA, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "the river {} runs past old mills and quiet gardens where people of {} walk in the evening light {}"


def measures(text):
    found = WORD.findall(text or "")
    runs = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
    counts = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    failed = len(found) < 10 or 100 * len(repeated) > 20 * len(found)
    symbols = sum(map((text or "").count, "#*$%&|<>"))
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_measures_match_a_plain_count(spark):
    texts = [None, "", " \n\t ", "one", "a b c d e a b c d e", "a a a a a a a", "x\ny\nx\n\n\nx ", "#tag *a* | b |   <c>"]
    texts += [" ".join(str(i % 700) for i in range(5000)), " ".join(str(i * i % 97) for i in range(300)), "é" * 100_000]
    got = judge_quality(documents(spark, texts)).collect()
    for r in got:
        assert r.text == texts[r.doc_id - 1] and r.gone == f"extra {r.doc_id}"
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
        assert tuple(r[n] for n in names) == measures(r.text), r.doc_id
        assert not (r.base_failed and r.kept)


def test_prose_stays_and_junk_goes(spark):
    prose = [PROSE.format(i, i * 7, i * 13) for i in range(300)]
    shouted = [(PROSE.format(i, i * 7, i * 13).upper()).replace(" ", "!! ") for i in range(20)]
    symbols = [PROSE.format(i, i * 7, i * 13).replace(" ", " | ") for i in range(20)]
    got = judge_quality(documents(spark, prose + shouted + symbols)).collect()
    assert {r.doc_id for r in got if r.kept} == set(range(1, 301))


def test_some_repetition_is_no_junk(spark):
    prose = [PROSE.format(i, i * 7, i * 13) for i in range(300)]
    lines = [f"{text}\nall rights reserved\nall rights reserved" for text in prose[:10]]
    phrases = [" ".join([*(f"word{i}" for i in range(k, k + 50)), *["to be or not to"] * 2]) for k in range(10)]
    assert all(r.kept for r in judge_quality(documents(spark, prose + lines + phrases)).collect())


def test_trust_follows_agreement():
    # The first two rules condemn the same texts; the third condemns one text in two of either kind.
    patterns = {(0, 0, 0): 450, (0, 0, -1): 450, (-1, -1, 0): 50, (-1, -1, -1): 50}
    _, weights = fit_votes(patterns)
    assert weights[0][-1] < -3 and weights[1][-1] < -3 and -1 < weights[2][-1] <= 0


def test_empty_table_and_repeated_rows(spark):
    assert judge_quality(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(7, PROSE, None, None, None, None)] * 3 + [(None, None, None, None, None, None)]
    assert [r.kept for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()] == [False] + [True] * 3


def test_one_bad_vote_condemns_only_if_its_rule_is_trusted():
    # The first three rules confirm each other; the last condemns texts that all others approve of.
    patterns = {(1, 1, 1, 1): 800, (-1, -1, -1, 1): 80, (-1, -1, 1, 1): 40, (-1, 1, -1, 1): 40, (-1, 1, 1, 1): 4, (1, 1, 1, -1): 40}
    prior, weights = fit_votes(patterns)
    odds = {votes: prior + sum(weight[vote] for weight, vote in zip(weights, votes)) for votes in patterns}
    assert odds[-1, 1, 1, 1] < 0 < odds[1, 1, 1, -1]
