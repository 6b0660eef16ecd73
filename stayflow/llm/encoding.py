"""Token ids of many texts, each distinct word being tokenized once."""

from __future__ import annotations

import os
from array import array
from unicodedata import is_normalized, normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

MAX_WORDS = 600_000  # words whose ids a worker remembers, about 120 MB
#: Byte-level vocabularies spell a byte as its Latin-1 character; those without a glyph follow from U+0100 on.
_WITHOUT_GLYPH = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_LETTERS = {byte: 0x100 + i for i, byte in enumerate(_WITHOUT_GLYPH)}


def shared_tokenizer(spark: SparkSession, file: str) -> Broadcast:
    """Read a tokenizer file once and send its definition, a few MB, to the tasks."""
    with open(file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def default_tokenizer_file() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and ASCII case.

    Such a tokenizer gives a text the ids of its space-separated parts in turn, so each
    distinct part of a batch is encoded once, and kept for later batches of a task. Parts made of
    letters only go straight to the tokenizer's model, which takes a quarter of the time.
    Texts that may hold special tokens are encoded whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.marks = {x: self._encode([x])[0] for x in ".,"}
        samples = ["cottage", "straße", "été", "Éa", "мир"]
        self.direct = [self._letters(x) for x in samples] == self._encode(samples)

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _letters(self, word: str) -> bytes:
        """Ids of a word of letters: lower-cased one by one, its bytes spelled in the model's byte alphabet."""
        if not word.isascii():
            word = "".join(map(str.lower, word)).encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [x.id for x in self.model.tokenize(word)]).tobytes()

    def _word_ids(self, words: list[str]) -> list[bytes]:
        # A full stop or comma right after a letter or digit is a token of its own.
        stems = [w[:-1] if w[-1:] in self.marks and normalize("NFC", w[-2:-1]).lower().isalnum() else w for w in words]
        if len(self.known) > MAX_WORDS:
            self.known = {}
        known, rest = self.known, []
        for stem in {s for s in stems if s not in known}:
            if self.direct and stem.isalpha() and is_normalized("NFC", stem) and "İ" not in stem:
                known[stem] = self._letters(stem)
            else:
                rest.append(stem)
        known.update(zip(rest, self._encode(rest)))
        return [known[s] if len(s) == len(w) else known[s] + self.marks[w[-1]] for s, w in zip(stems, words)]

    def forget(self) -> None:
        """Give back the memory of remembered words, which the worker's next tasks may need for other work."""
        self.known = {}
        pa.default_memory_pool().release_unused()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text closed by ``end_id``, and how many each text has."""
        texts = pc.fill_null(texts, "")
        special = pc.match_substring(texts, "<|").to_numpy(zero_copy_only=False)
        plain = pc.if_else(pa.array(special), "", texts)
        parts = pc.split_pattern(pc.replace_substring(pc.ascii_lower(plain), "\n", " "), " ")
        words = parts.flatten().dictionary_encode()
        ids = self._word_ids(words.dictionary.to_pylist()) + [array("I", [end_id]).tobytes()]
        ends = np.cumsum(pc.list_value_length(parts).to_numpy())
        order = np.insert(words.indices.to_numpy(), ends, len(ids) - 1)
        if special.any():
            whole = np.flatnonzero(special)
            order[ends[whole] + whole - 1] = np.arange(len(ids), len(ids) + len(whole))  # in place of the empty part
            ids += self._encode(texts.take(pa.array(whole)).to_pylist())
        sizes = np.array([len(x) // 4 for x in ids])
        starts = np.cumsum(sizes) - sizes
        lengths = sizes[order]
        before = np.cumsum(lengths) - lengths
        flat = np.frombuffer(b"".join(ids), np.uint32)[np.repeat(starts[order] - before, lengths) + np.arange(lengths.sum())]
        stops = (before + lengths)[ends + np.arange(len(ends))] if len(ends) else ends
        return flat, np.diff(np.append(0, stops))


_encoder: tuple[str, WordEncoder] | None = None


def word_encoder(definition: str) -> WordEncoder:
    """This worker's encoder, which later tasks of the worker use again."""
    global _encoder
    if _encoder is None or _encoder[0] != definition:
        _encoder = definition, WordEncoder(definition)
    return _encoder[1]


def small_batches(batch: pa.RecordBatch, rows: int = 2000):
    """Cut a batch so that the ids of one piece stay small."""
    return [batch.slice(i, rows) for i in range(0, batch.num_rows, rows)]
