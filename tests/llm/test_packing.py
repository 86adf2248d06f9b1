"""Token ids against the tokenizer itself, and packing as an exact round trip."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from textflock.llm.packing import pack_documents, plan
from textflock.llm.tokens import TOKENIZER_FILE, encoder, tokenizer_json


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    t.encode_special_tokens = True
    return t


ODD = ["", None, "Don't stop.'s (it's) 'tis 12,5 a1b2!", "é.è Ünü ß…. “x”.y ×. ÷,", "á. ́b .́c", "x y z \x1f\x85 w",
       "<|endoftext|> !!'ll .'s", "İstanbul ΣΑΣ Σ. ǅ", "a≠b", "日本語。テスト, ok", "x" * 5000, "~~~ --- a-b_c"]


def check(tokenizer, texts):
    ids, first = encoder(tokenizer_json()).encode(pa.array(texts, pa.string()))
    for text, a, b in zip(texts, first[:-1], first[1:]):
        assert ids[a:b].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_odd_texts_have_the_tokenizers_ids(tokenizer):
    check(tokenizer, ODD)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from("aBcé's.,!?'\" \n\t1(ñ"), st.characters(exclude_categories=["Cs"]))), max_size=5))
def test_any_text_has_the_tokenizers_ids(tokenizer, texts):
    check(tokenizer, texts)


@pytest.mark.parametrize("seed", range(4))
def test_plan_places_every_piece_once(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(rng.lognormal(3 + seed / 3, 1, 3000).astype(int) + 1, 200)
    counts = np.bincount(lengths, minlength=201)
    p = plan(counts, 200)
    assert (np.bincount(p["length"], p["many"], 201) == counts).all()
    used = {}
    for length, many, sequence, offset in zip(p["length"], p["many"], p["sequence"], p["offset"]):
        for s in range(sequence, sequence + many):
            used.setdefault(s, []).append((offset, length))
    for parts in used.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 200
    least = -(-int(lengths.sum()) // 200)
    assert len(used) <= max(least * 1.01 + 1, (lengths > 100).sum() + 1)


def test_round_trip(spark, tokenizer):
    rng = random.Random(5)
    texts = ODD + [" ".join(rng.choice(["the", "Sea,", "runs", "été."]) for _ in range(rng.randint(0, 80))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(3, texts[3], 1), (None, "lost id", 1)],
                                 "doc_id long, text string, length int").repartition(4)
    rows = pack_documents(docs, capacity=64).collect()
    pieces, sequences = {}, {}
    for r in rows:
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        assert len(ids) == r.length
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        if i != 3:
            whole = sum((ids for _, _, ids in sorted(pieces[i])), [])
            assert whole == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    assert len(pieces[3]) == 2 * len({p[0] for p in pieces[3]}) and None in pieces
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
