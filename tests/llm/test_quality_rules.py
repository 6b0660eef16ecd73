"""Text counts against plain Python, and rules on data made up for the test."""

import random
import re

import numpy as np

from stayflow.llm.quality_rules import judge_quality, learn_rules


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, g in enumerate(grams) if grams.count(g) > 1 for j in range(i, i + 5)}
    lines = text.split("\n")
    again = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def made_documents():
    rng = random.Random(6)
    rows = [(0, None), (1, ""), (2, " \n \n"), (3, "a b c d a b c d a b c d"), (4, "é è\n\né è\n é è\né è"), (5, "x\r\nx\r\nX\nx"), (6, "same " * 40)]
    for i in range(7, 400):
        words = [rng.choice("abcdefghé") * rng.randrange(1, 5) + rng.choice(["", "", "|", "\n"]) for _ in range(rng.randrange(60))]
        rows.append((i, " ".join(w + "**" * (i % 4 == 0) for w in words)))
    return rows


def test_counts_and_verdicts(spark):
    rows = made_documents()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, rule string, n_words int").repartition(3)
    labels = spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(7, 400)] + [(None, 1, 0), (9, None, 0), (9, 1, 0)], "doc_id long, quality int, toxic int")
    out = {r.doc_id: r for r in judge_quality(docs, labels).collect()}
    assert {k: tuple(out[k])[1:6] for k, _ in rows} == {k: counts(t) for k, t in rows}
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in out.values())
    judged = [r for r in out.values() if not r.base_failed]
    assert np.mean([r.kept == (r.doc_id % 4 != 0) for r in judged]) > 0.95
    assert all((r.rule is None) or not r.kept for r in out.values())


def test_without_labels_only_base_limits_count(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k"), (2, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {(r.doc_id, r.kept) for r in judge_quality(docs, labels).collect()} == {(1, True), (2, False)}
    assert judge_quality(docs.limit(0), labels).count() == 0


def test_rules_combine_thresholds():
    rng = np.random.default_rng(2)
    rows = {"a": rng.random(3000), "b": rng.random(3000), "noise": rng.random(3000)}
    bad = (rows["a"] > 0.7) & (rows["b"] <= 0.4)
    rules = learn_rules(rows, bad)
    assert len(rules) == 1 and {c.feature for c in rules[0].conditions} == {"a", "b"}
    assert not learn_rules(rows, rng.random(3000) < 0.5)
