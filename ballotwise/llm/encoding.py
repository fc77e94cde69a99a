"""Token ids of whole texts, with a per-process cache of encoded words.

Word-level BPE tokenizers drop white space and never merge across it, so a
text's ids are the concatenation of its words' ids. Words repeat, so most
of a corpus is encoded by dictionary lookups.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

#: Texts are encoded in slices of about this many characters.
SLICE_CHARS = 1_000_000

#: Latin letters, then ASCII punctuation without the apostrophe.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class WordEncoder:
    """Encode texts into little-endian ids, word by word.

    The tokenizer must lower-case, part letters from punctuation, mark word
    ends and drop white space. The first text of every slice is also encoded
    whole; ``ValueError`` tells of a tokenizer for which the results differ.

    A text may spell out a special token of the tokenizer. It gives that
    token's id, or with ``markers_as_text`` the ids of ordinary text.

    The cache keeps the first ``max_words`` distinct words, which include the
    frequent ones; later words are encoded anew in each slice, so memory
    stays bounded on any corpus.
    """

    def __init__(self, tokenizer_json: str, markers_as_text: bool = False, max_words: int = 500_000):
        self.whole = Tokenizer.from_str(tokenizer_json)
        self.whole.encode_special_tokens = markers_as_text
        spec = json.loads(tokenizer_json)
        suffix = spec["model"].get("end_of_word_suffix")
        if not suffix:
            raise ValueError("this tokenizer does not mark word ends, so white space matters to it")
        # Stems are normalised already; without those steps they encode three times as fast.
        steps = [{"type": "WhitespaceSplit"}, {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]
        spec |= {"normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "Sequence", "pretokenizers": steps}}
        self.stems = Tokenizer.from_str(json.dumps(spec))
        vocabulary = self.stems.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.max_words = max_words
        self.cache: dict[str, bytes] = {"": b""}

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        found = self.whole.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype=ID_TYPE).tobytes() for e in found]

    def _encode_stems(self, stems: list[str]) -> Iterator[bytes]:
        for k in range(0, len(stems), 1000):
            part = stems[k : k + 1000]
            ids = np.array(self.stems.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, dtype=ID_TYPE)
            ends = (np.flatnonzero(self.ends_word[ids]) + 1) * ID_TYPE.itemsize
            if len(ends) != len(part):
                raise ValueError("this tokenizer does not mark the end of every word")
            data, start = ids.tobytes(), 0
            for end in ends.tolist():
                yield data[start:end]
                start = end

    def _learn(self, words: Iterable[str]) -> None:
        """Put ``words`` into the cache, together with their stems and punctuation."""
        plain, other = [], set()
        for word in words:
            if match := _PLAIN_WORD.fullmatch(word):
                plain.append((word, match[1].lower(), match[2]))
            else:
                other.add(word)
        stems = list({stem for _, stem, _ in plain if stem not in self.cache})
        self.cache.update(zip(stems, self._encode_stems(stems)))
        other = list(other.union(end for _, _, end in plain if end not in self.cache))
        self.cache.update(zip(other, self._encode_whole(other)))
        self.cache.update((word, self.cache[stem] + self.cache[end]) for word, stem, end in plain)

    def _slice(self, texts: list[str]) -> list[bytes]:
        words = [t.replace("\n", " ").split(" ") for t in texts]
        known = len(self.cache)
        self._learn([w for w in set().union(*words) if w not in self.cache])
        out = [b"".join(map(self.cache.__getitem__, w)) for w in words]
        for _ in range(len(self.cache) - max(known, self.max_words)):
            self.cache.popitem()
        if self._encode_whole(texts[:1]) != out[:1]:
            raise ValueError("this tokenizer does not encode words independently of white space")
        return out

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text as bytes; a null text counts as empty."""
        part: list[str] = []
        size = 0
        for text in texts:
            part.append(text or "")
            size += len(part[-1])
            if size >= SLICE_CHARS:
                yield from self._slice(part)
                part, size = [], 0
        if part:
            yield from self._slice(part)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Hand texts to Python in batches of few rows while a write runs; texts may be long."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, rows)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def share_tokenizer(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    """Ship a tokenizer file (a few MB) to the executors, which need not see its folder."""
    with open(tokenizer_path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str, markers_as_text: bool) -> WordEncoder:
    return WordEncoder(tokenizer_json, markers_as_text)


def worker_encoder(tokenizer: Broadcast, markers_as_text: bool = False) -> WordEncoder:
    """This Python worker's encoder; its cache lives on across tasks."""
    return _encoder(tokenizer.value, markers_as_text)
