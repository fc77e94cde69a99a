"""The words of many texts as one array of integers, so that numpy works on whole batches of documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Parts texts. No UTF-8 text holds this byte.
BREAK = b"\xff"

#: Texts are handled together until they have this many bytes; a longer text is handled alone.
SLICE_BYTES = 8 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """All words of some texts: ``codes`` index ``vocabulary``, and text k has the words ``bounds[k]`` to ``bounds[k + 1]``."""

    codes: np.ndarray
    vocabulary: pa.BinaryArray
    bounds: np.ndarray


def split_words(joined: bytes) -> Words:
    """Words between ASCII white space, of texts that ``BREAK`` parts."""
    tokens = pa.array((BREAK + joined).replace(BREAK, b" \xff ").split(), pa.binary()).dictionary_encode()
    codes = tokens.indices.to_numpy()
    # The first token is a break, so breaks have code 0.
    breaks = np.flatnonzero(codes == 0)
    bounds = np.append(breaks - np.arange(len(breaks)), len(codes) - len(breaks))
    return Words(codes[codes > 0].astype(np.int64) - 1, tokens.dictionary.slice(1), bounds)


def left_in_text(bounds: np.ndarray) -> np.ndarray:
    """For every word, the number of words from it to the end of its text, itself included."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])


def spelled(words: pa.BinaryArray) -> np.ndarray:
    """Words as an array of Python bytes, made many times faster than by ``to_pylist``."""
    return words.to_numpy(zero_copy_only=False)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of every word, equal for equal words of any batch."""
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, spelled(words.vocabulary)), np.uint64, len(words.vocabulary))
    return own[words.codes]


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash pairs of hashes; the order within a pair counts."""
    mixed = (first ^ (first >> np.uint64(32))) * _MIX + second
    mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX
    return mixed ^ (mixed >> np.uint64(32))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every ``size`` consecutive words; the result is ``size - 1`` shorter than ``hashes``."""
    if len(hashes) < size:
        return hashes[:0]
    # Windows of 1, 2, 4, ... words are joined as the bits of ``size`` say.
    power, found, width = hashes, None, 0
    while True:
        if size & 1:
            found = power if found is None else pair_hashes(found[: len(power) - width], power[width:])
            width = width + (len(hashes) - len(power) + 1)
        size >>= 1
        if not size:
            return found
        step = len(hashes) - len(power) + 1
        power = pair_hashes(power[: len(power) - step], power[step:])


def slices(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that the binary column ``text`` has about ``SLICE_BYTES`` in each part."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // SLICE_BYTES
        starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def joined_texts(batch: pa.RecordBatch, text: str = "text") -> bytes:
    """The texts of a batch with a ``BREAK`` between them; a null text counts as empty."""
    return BREAK.join(t or b"" for t in batch.column(text).to_pylist())
