"""Benchmark hits against a plain scan of all word windows."""

import hashlib
import random
import re

from stayflow.llm import decontaminate


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(docs, items):
    out = set()
    for key, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item, passage in items:
            wanted = words_of(passage)
            size = min(13, len(wanted))
            grams = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if size and tuple(words[i:i + size]) in grams:
                    hit.update(range(i, i + size))
                    found.add("null" if item is None else str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.add((key, len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words)))
    return out


def made_tables():
    """Texts made up for the test; some documents quote parts of items."""
    rng = random.Random(4)
    draw = lambda n, k=40: [rng.choice(["a", "é", "x9", "Über", "z"]) + str(rng.randrange(k)) for _ in range(n)]
    items = [(i, " ".join(draw(n))) for i, n in enumerate((40, 13, 12, 6, 3, 1, 60, 14, 0))] + [(9, None), (0, "a1 A1 a1"), (None, "only once here")]
    docs = [(0, None), (1, ""), (2, "!?"), (3, "a1 a1 a1 a1 a1"), (4, "ONLY once, HERE")]
    for _ in range(60):
        text = draw(rng.randrange(80))
        for _ in range(rng.randrange(3)):
            passage = (rng.choice(items)[1] or "").split()
            start = rng.randrange(len(passage) + 1)
            at = rng.randrange(len(text) + 1)
            text[at:at] = passage[start:start + rng.choice([12, 13, 20, 99])] if rng.random() < 0.6 else passage
        docs.append((len(docs), rng.choice([" ", "-", "\n"]).join(text)))
    return docs, items


def test_hits_equal_brute_force(spark, monkeypatch):
    docs, items = made_tables()
    tables = spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string")
    expected = brute_force(docs, items)
    assert {tuple(r)[:6] for r in decontaminate.find_benchmark_text(*tables).collect()} == expected
    monkeypatch.setattr(decontaminate, "SLICE_WORDS", 200)
    assert {tuple(r)[:6] for r in decontaminate.find_benchmark_text(*tables).collect()} == expected


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b c", "x", 3)], "doc_id long, text string, items string, row_id int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[:4] for r in decontaminate.find_benchmark_text(docs, items).collect()] == [(1, 3, 0, 0)]
    assert decontaminate.find_benchmark_text(docs.limit(0), docs.selectExpr("doc_id item_id", "text")).count() == 0
    assert decontaminate.drop_contaminated(docs, docs.selectExpr("doc_id item_id", "text")).columns == docs.columns
