"""Exact round trips of ids through the coder and the files."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from stayflow.llm import token_files
from stayflow.llm.encoding import default_tokenizer_file
from stayflow.llm.id_coder import decode_blocks, encode_blocks


@pytest.mark.parametrize("vocabulary", [2, 300, 49408])
def test_blocks_decode_to_their_ids(vocabulary):
    rng = np.random.default_rng(1)
    ids = np.vstack([rng.integers(0, vocabulary, 5000), np.zeros(5000, int), np.arange(5000) % min(50, vocabulary), np.full(5000, vocabulary - 1),
                     np.minimum(rng.geometric(0.05, 5000), vocabulary) - 1])
    coded = encode_blocks(ids, vocabulary)
    assert (decode_blocks(coded, 5000, vocabulary) == ids).all()
    assert len(coded[1]) < 200 and len(coded[2]) < 1500 and len(coded[0]) < 5000 * (np.log2(vocabulary) + 1) / 8 + 100
    assert encode_blocks(ids[2:3], vocabulary) == coded[2:3]  # blocks don't depend on each other


def test_files_keep_order_and_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "ROW_IDS", 700)
    texts = [None, "", "One sea, two seas."] + ["word cottage " * (i % 40) for i in range(60)]
    rows = [(100 - i, t, "x") for i, t in enumerate(texts)] + [(None, "null id", "x"), (5, "twice", None), (5, "twice", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(3)
    token_files.write_token_files(docs, str(tmp_path / "a"), default_tokenizer_file())
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "a")).collect(), key=lambda r: r.start)
    tokenizer, at = Tokenizer.from_file(default_tokenizer_file()), 0
    for r, (key, text, _) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0])), strict=True):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.doc_id, r.start, r.n_tokens) == (key, at, len(ids)) and ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        at += len(ids)
    token_files.write_token_files(docs.limit(0), str(tmp_path / "b"), default_tokenizer_file())
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0
