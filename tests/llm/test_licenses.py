"""Phrase places and template matches against plain Python."""

import random
import re
import textwrap

from stayflow.llm.licenses import PHRASES, TEMPLATES, scan_licenses


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(text):
    words, places, base = words_of(text), [], set()
    for phrase, label in PHRASES.items():
        wanted = phrase.split()
        at = [i for i in range(len(words)) if words[i:i + len(wanted)] == wanted]
        places += at
        base |= {label} if at else set()
    best, labels = 0.0, set(base)
    blocks, longest = [words_of(line) for line in (text or "").split("\n")], max(len(words_of(t)) for _, t, _, _ in TEMPLATES)
    for paragraph in re.split(r"\n[^\S\n]*(?:\n[^\S\n]*)+", text or ""):
        if "\n" in paragraph.strip(" "):  # wrapped: also runs of words over line ends
            run = re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in paragraph))
            blocks += [run[i:i + 2 * longest] for i in range(0, max(len(run) - longest, 1), longest)]
    for block in blocks:
        for label, template, must, never in TEMPLATES:
            if not set(must.split()) <= set(block) or set(never.split()) & set(block):
                continue
            wanted = set(words_of(template))
            share = len(wanted & set(block)) / len(wanted)
            if share >= 0.8:
                labels.add(label)
                best = max(best, share)
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), 1.0 if places else best)


def test_reports_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", "\n", "MIT License MIT license, mit-license", "CC\nBY", "cc bye", "xmit license", "Apache License", "gnu gnu general public license!", "é cc by é", "ccby"]
    pool = [*PHRASES, *[t for _, t, _, _ in TEMPLATES], "some words", "under the license", "é", "\n", "\n\n"]
    for _ in range(150):
        words = " ".join(rng.choice(pool) for _ in range(rng.randrange(6))).split(" ")
        texts.append(" ".join(w for w in words if rng.random() < 0.93))
    docs = spark.createDataFrame([(i, t, "x", 2) for i, t in enumerate(texts)], "doc_id long, text string, label string, row int").repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in scan_licenses(docs).collect()}
    assert found == {i: brute_force(t) for i, t in enumerate(texts)}
    assert scan_licenses(docs.limit(0)).count() == 0


def test_wrapped_notices(spark):
    rows = []
    for label, template, _, _ in TEMPLATES:
        for width in (12, 40, 75):
            for before in ("", "Some words come before. " * 7):
                lines = textwrap.wrap(f"{before}{template} and so on, until the end of it.", width)
                rows.append((len(rows), "Copyright (c) the authors\n\n" + "\n".join(f" * {line}" for line in lines), label))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    found = {r.doc_id: r.labels.split(",") for r in scan_licenses(docs).collect()}
    assert [(i, label) for i, _, label in rows if label not in found[i]] == []


def test_each_notice_has_its_own_label_only(spark):
    notices = {"Licensed under CC BY 4.0.": "cc-by", "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc", "Licensed under CC BY-SA 4.0.": "cc-by,cc-by-sa",
               "This Source Code Form is subject to the terms of the Mozilla Public License, Version 2.0": "mpl", "Licensed under the Mozilla Public License, Version 2.0": "",
               "Licensed under the GNU General Public License, Version 2.0": "gpl", "Licensed under the Apache License, Version 2.0": "apache",
               "Released under the BSD license.": "", "Released under the MIT license.": "mit",
               "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "",
               "This work is licensed under the GNU Lesser General Public License, version 3.": ""}
    found = {r.text: r.labels for r in scan_licenses(spark.createDataFrame([(i, t) for i, t in enumerate(notices)], "doc_id long, text string"))
             .join(spark.createDataFrame([(i, t) for i, t in enumerate(notices)], "doc_id long, text string"), "doc_id").collect()}
    assert found == notices
