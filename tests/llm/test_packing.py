"""Packed pieces put together again against the plain tokenizer."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from stayflow.llm.encoding import WordEncoder, default_tokenizer_file
from stayflow.llm.packing import pack_documents, packed_documents

ODD = [None, "", " ", "\n\n", "Don't STOP,now... a.b, 3,4.5. É. É, K. İ.", "<|endoftext|> x", "a<|startoftext|>b <|ENDOFTEXT|>", "tab\tand space\r\n x",
       "我们,是. \U0001f600, \U0001f600.", "word " * 5000, "²,½. ẍ, ̈,", "'s 'LL it's, '."]


def plain_ids(texts, end_id):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return [x.ids + [end_id] for x in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_word_encoder_equals_tokenizer(spark, sf0001):
    texts = ODD + [r.text for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("text").collect()]
    encoder = WordEncoder(open(default_tokenizer_file(), encoding="utf-8").read())
    for _ in range(2):
        ids, counts = encoder.encode(pa.array(texts), 7)
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == plain_ids(texts, 7)


def test_pieces_hold_every_token_once(spark):
    rng = random.Random(3)
    texts = ODD + [" ".join(rng.choice(["sea", "Cottage", "x1"]) for _ in range(rng.randrange(300))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, part int").repartition(4)
    pieces = pack_documents(docs, default_tokenizer_file(), length=64).collect()
    expected = plain_ids(texts, 1)
    found = {}
    for p in sorted(pieces, key=lambda p: p.start):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0 and p.start == len(found.get(p.doc_id, [])) and p.doc_tokens == len(expected[p.doc_id])
        found.setdefault(p.doc_id, []).extend(ids)
    assert found == dict(enumerate(expected))
    at = 0
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert (p.sequence_id, p.offset) == divmod(at, 64)
        at += p.length
    assert at == sum(map(len, expected))
    assert pack_documents(docs.limit(0), default_tokenizer_file()).count() == 0


def test_checksums_of_stored_documents(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}
    ids = dict(zip(texts, plain_ids(texts.values(), 1)))
    for p in packed_documents(spark, sf0001).collect():
        assert p.ids_crc32 == zlib.crc32(np.array(ids[p.doc_id][p.start:p.start + p.length], "<u4").tobytes())


def test_workers_forget_words_after_a_task(spark):
    docs = spark.createDataFrame([(i, f"harbour{i} lantern{i}") for i in range(40)], "doc_id long, text string").repartition(4)
    assert pack_documents(docs, default_tokenizer_file()).count() == 40

    def remembered(batches):
        import pyarrow as pa
        from stayflow.llm import encoding

        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(encoding._encoder[1].known) if encoding._encoder else 0]})

    assert {r.n for r in docs.mapInArrow(remembered, "n long").collect()} == {0}
