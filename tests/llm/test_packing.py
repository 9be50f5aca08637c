"""Packed sequences give back every document's ids."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import frame, prose
from trialscope.llm.packing import pack
from trialscope.llm.tokens import Encoder, default_tokenizer

#: Odd white space, contractions and a special token's name, made up for the test.
ODD = ["", "  a  b ", "x\n\ny", "don't stop.  Now\t!\n", "<|endoftext|> hi", "a <|endoftext|>b.<|endoftext|>\nc  <|endoftext|>  d", "x.<|endoftext|>, y <|endoftext",  "日本語 テスト。 ok", "a b  c", "\n", " ", "é. à, ñ!'s 's", "a\n b \nc\r\nd", "😀 😀\n😀", "x" * 5000, "a.b..c ... d", "1.5 2,5;z"]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_agrees_with_the_library(plain):
    import pyarrow as pa

    texts = [*ODD, None, prose(1, 3000)]
    ids, first = Encoder(default_tokenizer()).encode(pa.array(texts).slice(1))
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:], strict=True)] == [plain(t) for t in texts[1:]]


def test_round_trip(spark, plain):
    texts = [*ODD, None, *(prose(i, 40 * i) for i in range(30)), prose(99, 4000)]
    rows = pack(frame(spark, texts).repartition(5), default_tokenizer(), length=256).collect()
    sequences, docs = {}, {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        held = sequences.setdefault(r.sequence_id, [])
        assert r.offset == len(held)
        ids = np.frombuffer(r.ids, "<u4").tolist()
        held += ids
        docs.setdefault(r.id, []).append((r.start, ids, r.doc_tokens))
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(len(s) == 256 for k, s in sequences.items() if k < len(sequences) - 1)
    for i, text in enumerate(texts):
        pieces = sorted(docs[i])
        assert [x for _, ids, _ in pieces for x in ids] == [*plain(text), 0]
        assert pieces[0][2] == len(plain(text)) + 1


def test_empty_table(spark):
    assert pack(frame(spark, []), default_tokenizer()).collect() == []
