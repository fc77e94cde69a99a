"""Tell a text's language by comparing ranks of frequent letter n-grams.

A language's profile is its most frequent n-grams in order. A text is given
the language in whose profile its own most frequent n-grams are least out of
place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotwise.session import ship_package

UNDETERMINED = "und"

#: Letters in an n-gram at most: four UTF-16 units fill a 64-bit number.
_LONGEST = 4

#: Longer texts are counted in parts of so many units.
_PART = 1 << 20

Profiles = dict[str, list[int]]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each UTF-16 unit as itself if it is a letter, else as a space."""
    units = np.full(1 << 16, ord(" "), dtype=np.uint16)
    letters = [c for c in range(1 << 16) if chr(c).isalpha()]
    units[letters] = letters
    return units


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the n-grams of a whole text, within words that have a space on each side."""
    units = np.frombuffer(f" {text.lower()} ".encode("utf-16-le", "surrogatepass"), dtype="<u2")
    codes, counts = [], []
    for start in range(0, len(units), _PART):
        part = _letters()[units[start : start + _PART + _LONGEST - 1]]
        space = part == ord(" ")
        own = min(len(part), _PART)
        gram, inner, grams = part.astype(np.uint64), np.zeros(len(part), dtype=bool), []
        for n in range(1, _LONGEST + 1):
            if n > 1:
                if len(gram) < 2:
                    break
                # A space may only start or end an n-gram.
                inner = inner[:-1] | (space[n - 2 : -1] if n > 2 else False)
                gram = (gram[:-1] << np.uint64(16)) | part[n - 1 :]
            wanted = ~inner & ~(space[: len(gram)] if n == 1 else space[: len(gram)] & space[n - 1 :])
            grams.append(gram[:own][wanted[:own]])
        found = np.unique(np.concatenate(grams), return_counts=True)
        codes.append(found[0])
        counts.append(found[1])
    if len(codes) == 1:
        return codes[0], counts[0]
    merged, place = np.unique(np.concatenate(codes), return_inverse=True)
    return merged, np.bincount(place, np.concatenate(counts)).astype(np.int64)


def most_frequent(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams in order; codes, which ascend, decide ties."""
    return codes[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, size: int = 400, sample: int = 2000) -> Profiles:
    """Profiles of ``size`` n-grams from rows (doc_id, text, lang); null texts and languages teach nothing.

    About ``sample`` texts of each language are counted, chosen by a hash of
    their id; all of a language that has fewer.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    share = labelled.groupBy("lang").agg((F.lit(float(sample)) / F.count(F.lit(1))).alias("share"))
    # One row per language.
    chosen = labelled.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("share") * (1 << 30))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                codes, counts = count_ngrams(text.as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(codes), pa.string()), pa.array(codes.view(np.int64)), pa.array(counts, pa.int64())],
                    names=["lang", "gram", "n"],
                )

    grams = chosen.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, dict[int, int]] = {}
    for r in grams.withColumn("rank", rank).where(F.col("rank") <= size).collect():
        profiles.setdefault(r["lang"], {})[r["rank"]] = r["gram"]
    return {lang: [grams[k] for k in sorted(grams)] for lang, grams in sorted(profiles.items())}


class RankClassifier:
    """Out-of-place distance of a text to every profile."""

    def __init__(self, profiles: Profiles, size: int):
        self.langs = list(profiles)
        self.size = size
        self.codes = np.unique(np.array([g for p in profiles.values() for g in p], dtype=np.int64).view(np.uint64))
        self.ranks = np.full((len(self.codes) + 1, len(self.langs)), -1, dtype=np.int64)
        for k, profile in enumerate(profiles.values()):
            self.ranks[np.searchsorted(self.codes, np.array(profile, dtype=np.int64).view(np.uint64)), k] = range(len(profile))

    def classify(self, text: str | None) -> tuple[str, float]:
        """Language and score: 1 for the profile's own order, 0 for no n-gram in common."""
        if not text or not self.langs:
            return UNDETERMINED, 0.0
        codes, counts = count_ngrams(text)
        if not len(codes):
            # Letters beyond the basic plane are in no profile.
            return (self.langs[0] if any(map(str.isalpha, text)) else UNDETERMINED), 0.0
        top = most_frequent(codes, counts, self.size)
        at = np.searchsorted(self.codes, top)
        at[at < len(self.codes)] = np.where(self.codes[at[at < len(self.codes)]] == top[at < len(self.codes)], at[at < len(self.codes)], len(self.codes))
        ranks = self.ranks[at]
        away = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(np.argmin(away))
        return self.langs[best], float(1 - away[best] / (self.size * len(top)))


def identify_languages(docs: DataFrame, profiles: Profiles, size: int = 400, least_score: float | None = None) -> DataFrame:
    """Add lang_pred and score to ``docs`` (text), from the text alone.

    A null text, or one without a letter, is ``und`` with score 0; so is all
    text if there are no profiles. With ``least_score``, only rows of a known
    language and at least that score are returned. Columns of ``docs`` with
    the added names are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("lang_pred", "score")
    classifier = RankClassifier(profiles, size)

    def classify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [classifier.classify(t.as_py()) for t in batch.column("text")]
            langs, scores = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            out = pa.RecordBatch.from_arrays([*batch.columns, langs, scores], names=[*batch.schema.names, "lang_pred", "score"])
            if least_score is not None:
                out = out.filter(pa.array([f[0] != UNDETERMINED and f[1] >= least_score for f in found], pa.bool_()))
            yield out

    schema = T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(classify, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, on which profiles are tested and never learnt."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))
