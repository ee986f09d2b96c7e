import base64
import os

import numpy as np
import pytest
import tiktoken

from ledgerlens.llm.byte_bpe import RANKS_FILE, SPLIT, ByteBpe, encode_texts
from tests.llm.rows import SCHEMA, documents


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def test_ids_and_bytes_match_the_reference_encoder(spark, ranks):
    texts = [
        None, "", " ", "\n\n  \t x", "It's the user's <|endoftext|> token", "naïve Ñandú 🙂🙃 中文字符 ‍́", "\x00\x7f\xa0\xad",
        "a" * 20_000, "don't DON'T 12345 ½ ²", "word " * 5000, "tab\tend \r\n  indented", "ΑΒΓ αβγ ՀԱՅ ﻿mark",
    ]
    by_token = {base64.b64decode(token): int(number) for token, number in map(bytes.split, ranks.splitlines())}
    plain = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=by_token, special_tokens={})
    got = encode_texts(documents(spark, texts)).collect()
    assert len(got) == len(texts)
    for r in got:
        text = texts[r.doc_id - 1]
        ids = plain.encode_ordinary(text or "")
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert bytes(r.decoded).decode() == (text or "") and r.text == text and r.gone == f"extra {r.doc_id}"


def test_offsets_and_split_characters(spark, ranks):
    text = "héllo 𓀀 wörld"
    [row] = encode_texts(documents(spark, [text]), with_offsets=True).collect()
    ids, offsets = np.frombuffer(row.ids, "<u4"), np.frombuffer(row.offsets, "<u4").reshape(-1, 2)
    bpe = ByteBpe(*ByteBpe.parts(ranks))
    pieces = [bpe.decode(ids[i : i + 1]) for i in range(len(ids))]
    assert b"".join(pieces).decode() == text
    split = 0
    for piece, (start, end) in zip(pieces, offsets):
        shown = piece.decode(errors="replace")
        split += "\ufffd" in shown
        assert "\ufffd" in shown or shown == text[start:end]
    assert split > 1 and offsets[0][0] == 0 and offsets[-1][1] == len(text)


def test_empty_table(spark):
    assert encode_texts(spark.createDataFrame([], SCHEMA)).collect() == []
