import json
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerlens.llm import token_alignment
from ledgerlens.llm.byte_bpe import byte_characters
from ledgerlens.llm.token_alignment import align_texts, overlaps, rate_links
from tests.llm.rows import documents

TEXTS = [
    "Hello world, hello again", "", None, " ", "  two  spaces\n\n\tand tabs ", "naïve café 東京 🙂🙂 हिन्दी", "<|endoftext|> </s> <0x41>", "▁ changed",
    "Hello world, hello again", "it's 12345 o'clock", "x" * 3000, " ".join(f"word{i} the of" for i in range(800)), "\x00 nul", "ﬁ ligature",
]


def brute_force(texts):
    """Groups and links of whole texts, by comparing sets of ends."""
    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, "byte_bpe_50k.json")
    first = Tokenizer.from_file(path)
    first.encode_special_tokens = True
    byte_of = {letter: byte for byte, letter in enumerate(byte_characters())}
    spelled = {i: bytes(byte_of[c] for c in t) for t, i in json.load(open(path))["model"]["vocab"].items() if all(c in byte_of for c in t)}
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    found = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        whole = (" " + (text or "")).encode()
        if not text or b"".join(spelled[i] for i in a) != whole or b"".join(map(piece, b)) != whole:
            found.append((0, 0, "", []))
            continue
        a_ends, b_ends = np.cumsum([len(spelled[i]) for i in a]).tolist(), np.cumsum([len(piece(i)) for i in b]).tolist()
        groups, links, at_a, at_b = [], [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            next_a, next_b = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append(",".join(map(str, a[at_a:next_a])) + "|" + ",".join(map(str, b[at_b:next_b])))
            links.append((a[next_a - 1], b[next_b - 1]))
            at_a, at_b = next_a, next_b
        found.append((len(a), len(b), ";".join(groups), links))
    return found


@pytest.mark.parametrize("common", [1, 20, 50_000])
def test_same_as_comparing_all_ends(spark, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common)
    aligned = align_texts(documents(spark, TEXTS).withColumnRenamed("gone", "a"))
    assert "text" not in aligned.columns
    got = rate_links(aligned).orderBy("doc_id").collect()
    want = brute_force(TEXTS)
    counts = Counter(link for *_, links in want for link in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    for row, (n_a, n_b, groups, links) in zip(got, want, strict=True):
        assert (row.n_a, row.n_b, row.groups, row.a) == (n_a, n_b, groups, f"extra {row.doc_id}")
        assert row.n_groups == row.n_links == len(links)
        assert row.n_best == sum(counts[link] == highest[link[1]] for link in links)
        assert row.count_sum == sum(counts[link] for link in links)


@pytest.mark.parametrize("size", [1, 2, 7, 64])
def test_pieces_of_any_size_give_the_same_overlaps(size):
    numbers = np.random.default_rng(size)
    for _ in range(20):
        end = int(numbers.integers(1, 60))
        a, b = (np.unique(np.append(numbers.integers(1, end + 1, numbers.integers(0, 40)), end)) for _ in range(2))
        want, group = [], 0
        for cut in sorted({*a.tolist(), *b.tolist()}):
            both = cut in a and cut in b
            want.append((int(np.searchsorted(a, cut)), int(np.searchsorted(b, cut)), both, group))
            group += both
        assert list(zip(*(found.tolist() for found in overlaps(a, b, size)))) == want


def test_empty_table(spark):
    assert rate_links(align_texts(documents(spark, []))).collect() == []
    assert [r.n_links for r in rate_links(align_texts(documents(spark, [None]))).collect()] == [0]
