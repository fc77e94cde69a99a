"""Phrases whose words stand together more often than their frequencies explain.

Counting every phrase of a corpus exactly would keep a counter for each one
that occurs only once. So the phrases are first counted by hash in mergeable
Misra-Gries summaries, one for each hash partition, with enough counters that
no frequent phrase can be lost. A second pass counts the survivors exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotwise.llm.encoding import small_batches
from ballotwise.llm.hash_parts import PACKED_SCHEMA, frequent_bitmap, number_of_parts, packed_counts
from ballotwise.llm.words import BREAK, Words, joined_texts, left_in_text, pair_hashes, slices, split_words, window_hashes, word_hashes
from ballotwise.session import ship_package
from ballotwise.sources.stages import new_run_dir, write_and_reload

UNKNOWN = "und"

#: A-Z becomes lower case; punctuation and line ends part a text into pieces.
_PIECES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 10)


def _by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple[str, Words]]]:
    """For each slice of the documents, the pieces of every language in it."""
    for batch in slices(batches):
        lang = batch.column("lang")
        yield [
            (name, split_words(joined_texts(batch.filter(pc.equal(lang, name))).translate(_PIECES)))
            for name in pc.unique(lang).to_pylist()
        ]


def _phrase_hashes(lang: str, words: Words, most_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For phrases of 1, 2, ... words: their first words, and a hash of the phrase and its language."""
    own, left, seed = word_hashes(words), left_in_text(words.bounds), np.uint64(xxhash.xxh3_64_intdigest(lang))
    for size in range(1, most_words + 1):
        first = np.flatnonzero(left >= size)
        yield first, pair_hashes(window_hashes(own, size)[first], seed)


def _distinct_phrases(words: Words, first: np.ndarray, size: int) -> tuple[pa.Array, np.ndarray]:
    """The distinct phrases of ``size`` words that start at ``first``, and how often each does."""
    key = words.codes[first]
    for k in range(1, size):
        # Number the phrases so far, so that no number outgrows 64 bits.
        _, key = np.unique(key, return_inverse=True)
        key = key * len(words.vocabulary) + words.codes[first + k]
    _, example, counts = np.unique(key, return_index=True, return_counts=True)
    parts = [words.vocabulary.take(pa.array(words.codes[first[example] + k])) for k in range(size)]
    return pc.binary_join_element_wise(*parts, b" ").cast(pa.string()), counts


def frequent_phrases(docs: DataFrame, least_count: int, most_words: int) -> DataFrame:
    """Exact counts (lang, size, phrase, count) of all phrases of up to ``most_words`` words that occur often enough.

    The phrase of no words stands for all places of a language: its count is the number of words.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("binary").alias("text"))
    # A word and the blank after it take two bytes or more.
    most_places = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 2 + 1
    parts = number_of_parts(spark, most_places * most_words)

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for languages in _by_language(batches):
            hashes = [h for lang, words in languages for _, h in _phrase_hashes(lang, words, most_words)]
            yield packed_counts(np.concatenate(hashes), parts, least_count)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for languages in _by_language(batches):
            for lang, words in languages:
                found = [(0, pa.array([""]), np.array([len(words.codes)]))]
                starts = np.ones(len(words.codes) + 1, dtype=bool)
                for size, (first, hashes) in enumerate(_phrase_hashes(lang, words, most_words), 1):
                    # A phrase is at most as frequent as the two that are one word shorter.
                    likely = starts[first] & starts[first + (size > 1)]
                    first = first[likely][bitmap.holds(hashes[likely])]
                    starts = np.zeros(len(starts), dtype=bool)
                    starts[first] = True
                    found.append((size, *_distinct_phrases(words, first, size)))
                for size, phrases, counts in found:
                    columns = [pa.array([lang] * len(phrases), pa.string()), pa.array([size] * len(phrases), pa.int32()), phrases, pa.array(counts)]
                    yield pa.RecordBatch.from_arrays(columns, names=["lang", "size", "phrase", "count"])

    bitmap = frequent_bitmap(rows.mapInArrow(summarise, PACKED_SCHEMA), parts, least_count)
    counted = rows.mapInArrow(count, "lang string, size int, phrase string, count long")
    totals = counted.groupBy("lang", "size", "phrase").agg(F.sum("count").alias("count"))
    return totals.where((F.col("count") >= least_count) | (F.col("size") == 0))


def _words(phrase: Column, first: int, count: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, count), " ")


def find_collocations(
    docs: DataFrame, least_count: int = 10, most_words: int = 3, top: int = 2000, inside_percent: int = 50
) -> DataFrame:
    """The strongest phrases of 2 to ``most_words`` words in each language of ``docs`` (text, lang).

    Words are parted by blanks and tabs, with A-Z in lower case, and no phrase
    goes over ``.,;:!?`` or a line end. A phrase that occurs ``a`` times, cut
    in two parts that occur ``l`` and ``r`` times, scores
    floor(1000000 a a / (l r)); its weakest cut counts, of equal ones the
    first. A phrase is left out if a longer one around it occurs
    ``inside_percent`` % as often or more. Returns the ``top`` of each
    language: lang, rank, phrase, a, l, r, n (the words of the language) and
    score. Equal scores go by a, then by phrase. A null lang counts as
    ``und``, a null text as empty; other columns are ignored.
    """
    if not 2 <= least_count <= 255 or most_words < 2:
        raise ValueError("count phrases of two words or more that occur 2 to 255 times at least")
    run = new_run_dir(docs.sparkSession, "collocations")
    with small_batches(docs.sparkSession, 2000):
        counts = write_and_reload(frequent_phrases(docs, least_count, most_words), f"{run}/phrases")
    part = counts.where("size > 0")
    phrases = counts.where("size > 1").select("lang", "size", "phrase", F.col("count").alias("a"))

    # A phrase's frequency bounds that of all around it, so one longer by one word decides for all longer ones.
    inner = F.explode(F.array(_words(F.col("phrase"), 1, F.col("size") - 1), _words(F.col("phrase"), 2, F.col("size") - 1)))
    around = phrases.where("size > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    alone = phrases.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < inside_percent * F.col("a"), F.lit(True)))

    cuts = alone.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang",
        "phrase",
        "a",
        "cut",
        _words(F.col("phrase"), 1, F.col("cut")).alias("first_part"),
        F.expr("array_join(slice(split(phrase, ' '), cut + 1, size - cut), ' ')").alias("rest"),
    )
    for name, column in (("first_part", "l"), ("rest", "r")):
        cuts = cuts.join(part.select("lang", F.col("phrase").alias(name), F.col("count").alias(column)), ["lang", name])
    # Integers of 38 digits hold these products exactly for counts of up to 10^15.
    score = F.expr("(1000000 * cast(a AS decimal(16,0)) * cast(a AS decimal(16,0))) div (cast(l AS decimal(16,0)) * cast(r AS decimal(16,0)))")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("w"))

    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.select("lang", "phrase", "a", "w.l", "w.r", "w.score").withColumn("rank", F.row_number().over(by_score))
    totals = counts.where("size = 0").select("lang", F.col("count").alias("n"))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score")
    )
