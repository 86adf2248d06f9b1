"""Training shards: the permutation, and reading back what was written."""

import glob
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from textflock.llm.shards import permuted, write_training_order
from textflock.llm.tokens import TOKENIZER_FILE


@pytest.mark.parametrize("size", [1, 2, 3, 5, 16, 17, 1000, 4097])
def test_permutation_is_a_bijection(size):
    slots = permuted(np.arange(size), size, key=3)
    assert sorted(slots.tolist()) == list(range(size))
    if size > 100:
        assert (slots != permuted(np.arange(size), size, key=4)).any()


def test_round_trip(spark, tmp_path):
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    texts = {i: " ".join(["ocean", "Über", "x,"][: i % 4] * (i % 17)) for i in range(300)} | {300: None, 301: ""}
    docs = spark.createDataFrame([(i, x, i) for i, x in texts.items()], "doc_id long, text string, shard int").repartition(3)
    path = str(tmp_path / "out")
    index = {r.slot: r for r in write_training_order(docs, path, key=9, length=32, per_shard=10).collect()}
    records = []
    for shard in range(len(glob.glob(f"{path}/shard=*"))):
        (file,) = glob.glob(f"{path}/shard={shard}/part-*")
        data = np.fromfile(file, "<u2").reshape(-1, 33)
        assert (data[:, 32] == 0).all()
        records += data[:, :32].tolist()
    assert len(records) == len(index) and sorted(index) == list(range(len(records)))
    found = set()
    for slot, ids in enumerate(records):
        r = index[slot]
        assert (r.shard, r.record) == divmod(slot, 10)
        found.update(r.doc_ids)
        for k, doc in enumerate(r.doc_ids[1:-1]):  # documents that lie whole inside a sequence
            whole = t.encode(texts[doc] or "", add_special_tokens=False).ids + [1]
            assert " ".join(map(str, whole)) in " ".join(map(str, ids))
    assert found == set(texts)
    every = sum((t.encode(x or "", add_special_tokens=False).ids + [1] for x in texts.values()), [])
    written = [i for ids in records for i in ids]
    assert np.bincount(written, minlength=50000)[2:].tolist() == np.bincount(every, minlength=50000)[2:].tolist()


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert write_training_order(docs, str(tmp_path / "none"), key=1).count() == 0
