"""Readable quality rules for documents, learned from labelled statistics.

Sequential covering learns one rule at a time. A rule is a conjunction of thresholds on text
statistics; it grows on two thirds of the labelled rows as long as a threshold makes it purer,
and loses conditions that don't pay on the other third. Rows it covers are put aside before the
next one is learned. The ordered rules become one Spark conditional expression.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm.words import NOT_SPACE, U64, mix, split_words, text_chunks, windows
from stayflow.session import materialize

MAX_LABELLED = 50_000   # labelled rows that rules are learned from, chosen by hash
MIN_PRECISION = 0.95    # a rule that rejects documents must be right this often on unseen rows
MIN_COVER = 5           # unseen rows a rule must cover
REPEAT_WINDOW = 5
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]
_BYTES = np.arange(256)
_SYMBOLS = np.isin(_BYTES, list(b"#*$%&|<>"))
_CHARACTER_STARTS = (_BYTES < 0x80) | (_BYTES >= 0xC0)
_CAPITALS = (_BYTES >= 0x41) & (_BYTES <= 0x5A)


def _repeated(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries equal another one of the same row, and which of them an earlier one."""
    keys = hashes ^ mix(rows.astype(U64) + U64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return shared, later


def _measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = {name: [] for name in STATISTICS}
        for _, _, data, offsets in text_chunks(batch.column("text")):
            def per_text(flags: np.ndarray, at: np.ndarray = offsets) -> np.ndarray:
                return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[at])

            words = split_words(data, offsets, lower=False)
            lines = split_words(data, offsets, _BYTES != 0x0A, lower=False)
            filled = words.starts[np.minimum(np.searchsorted(words.starts, lines.starts), len(words.starts) - 1)] < lines.ends if len(words.starts) else np.zeros(len(lines.starts), bool)
            grams, of = windows(words.hashes, REPEAT_WINDOW), words.rows()
            covered = np.zeros(len(of) + 1, np.int64)
            at = np.flatnonzero(of[:len(grams)] == of[len(of) - len(grams):])
            at = at[_repeated(of[at], grams[at])[0]]
            np.add.at(covered, at, 1)
            np.add.at(covered, at + REPEAT_WINDOW, -1)
            for name, values in (
                ("n_words", words.counts), ("word_chars", per_text((NOT_SPACE & _CHARACTER_STARTS)[data])),
                ("n_symbols", per_text(_SYMBOLS[data])), ("n_dup_lines", per_text(_repeated(lines.rows(), lines.hashes)[1] & filled, lines.first)),
                ("n_repeat_words", per_text(np.cumsum(covered)[:-1] > 0, words.first)), ("n_lines", per_text(filled, lines.first)),
                ("n_capitals", per_text(_CAPITALS[data])),
            ):
                columns[name].append(values)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id")] + [
            pa.array(np.concatenate(x) if x else [], pa.int64()) for x in columns.values()], ["doc_id", *columns])


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over each whole text (``doc_id``, ``text``); a null text counts as empty.

    ``n_words`` (runs without white space), ``word_chars`` (characters in them), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words`` (words in
    5-word windows found more than once), ``n_lines`` (lines with a word), ``n_capitals``.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _measured, ", ".join(f"{x} long" for x in ["doc_id", *STATISTICS]))


#: What rules compare: each statistic as a share of what it is counted over.
FEATURES = {
    "n_words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "line_length": "n_words / greatest(n_lines, 1)",
}


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


class Rule(NamedTuple):
    conditions: tuple[Condition, ...]
    precision: float


def _covers(conditions: Iterable[Condition], rows: dict[str, np.ndarray], n: int) -> np.ndarray:
    hit = np.ones(n, bool)
    for feature, above, threshold in conditions:
        hit &= (rows[feature] > threshold) == above
    return hit


def _best_condition(rows: dict[str, np.ndarray], bad: np.ndarray) -> Condition | None:
    """The threshold with the largest information gain for the bad rows."""
    base, best, found = np.log2(max(bad.mean(), 1e-9)), 1e-9, None
    for feature, values in rows.items():
        order = np.argsort(values, kind="stable")
        ordered, below = values[order], np.cumsum(bad[order])
        cuts = np.flatnonzero(ordered[1:] > ordered[:-1])
        for above in (False, True):
            size = len(bad) - cuts - 1 if above else cuts + 1
            hits = below[-1] - below[cuts] if above else below[cuts]
            gain = hits * (np.log2(np.maximum(hits / size, 1e-9)) - base)
            if len(gain) and gain.max() > best:
                at = cuts[np.argmax(gain)]
                best, found = gain.max(), Condition(feature, above, float((ordered[at] + ordered[at + 1]) / 2))
    return found


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray, seed: int = 1) -> list[Rule]:
    """An ordered list of rules that cover ``bad`` rows of a feature table."""
    n = len(bad)
    grow = np.random.default_rng(seed).random(n) < 2 / 3
    left, rules = np.ones(n, bool), []
    while (left & grow & bad).any():
        conditions, at = [], left & grow
        while not bad[at].all() and (found := _best_condition({k: v[at] for k, v in rows.items()}, bad[at])):
            # A tighter threshold takes the place of the one it implies.
            conditions = [c for c in conditions if c[:2] != found[:2]] + [found]
            at &= _covers([found], rows, n)

        def worth(chosen: list[Condition]) -> float:
            hit = _covers(chosen, rows, n) & left & ~grow
            return (bad[hit].sum() + 1) / (hit.sum() + 2) if chosen else 0.0

        while len(conditions) > 1:
            shorter = max((conditions[:i] + conditions[i + 1:] for i in range(len(conditions))), key=worth)
            if worth(shorter) < worth(conditions):
                break
            conditions = shorter
        hit = _covers(conditions, rows, n) & left
        unseen = hit & ~grow
        if not conditions or unseen.sum() < MIN_COVER or bad[unseen].mean() < MIN_PRECISION:
            break
        rules.append(Rule(tuple(conditions), float(bad[unseen].mean())))
        left &= ~hit
    return rules


def rejected_by(rules: list[Rule]) -> Column:
    """Number of the first rule, from 1, that rejects a row of statistics; NULL where none does."""
    chosen = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        tests = [F.expr(FEATURES[c.feature]) > c.threshold if c.above else F.expr(FEATURES[c.feature]) <= c.threshold for c in rule.conditions]
        chosen = F.when(reduce(Column.__and__, tests), F.lit(i)).otherwise(chosen)
    return chosen


def judge_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Decide which documents (``doc_id``, ``text``) to keep, by fixed base limits and learned rules.

    ``labels`` (``doc_id``, ``quality`` 0 or 1) may cover some documents; up to ``max_labelled`` of
    them, chosen by hash, teach the rules. Without usable labels only the base limits count: at least
    10 words, and at most 20 per cent of them in repeated windows. Returns a row a document with
    ``doc_id``, the counts, ``base_failed``, ``kept`` and ``rule``, the text of the rule that rejected it.
    Repeated labels of a document count once each value; null ones not at all. Other columns are ignored.
    """
    statistics = materialize(text_statistics(docs), "text-statistics")
    labelled = (labels.select("doc_id", "quality").dropna().distinct().orderBy(F.xxhash64("doc_id", "quality")).limit(max_labelled)
                .join(statistics, "doc_id").select("doc_id", "quality", *[F.expr(x).alias(k) for k, x in FEATURES.items()])
                .toPandas().sort_values(["doc_id", "quality"], kind="stable"))
    rules = learn_rules({k: labelled[k].to_numpy(float) for k in FEATURES}, labelled["quality"].to_numpy() == 0)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    names = F.array(*[F.lit(" and ".join(map(str, r.conditions))) for r in rules]).cast("array<string>")
    return (statistics.withColumns({"base_failed": failed, "rejected_by": rejected_by(rules)})
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.col("rejected_by").isNull()).alias("kept"),
                    F.when(F.col("rejected_by").isNotNull(), F.get(names, F.col("rejected_by") - 1)).alias("rule")))


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Quality verdicts for all stored documents."""
    return judge_quality(spark.read.parquet(f"{path}/documents.parquet"), spark.read.parquet(f"{path}/labels.parquet"))
