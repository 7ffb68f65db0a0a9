"""Groups of spelling variants among the words of a corpus.

A word's possible neighbours, one letter removed or replaced, are generated as hashes
and looked up in Bloom filters of the vocabulary, one filter per word length.  Only hits
are shuffled, to a join with the vocabulary that removes false hits.  A word with one letter
more is found from the longer word's side, and a replacement from the side with the smaller
letter, so every pair is generated once.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import text
from wardline.llm.tables import written
from wardline.session import new_work_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(text)

LETTERS = "A-Za-zÀ-ÿ"
REPLACEMENTS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)
LONGEST = 64                # longer words share one filter
WORDS_PER_BLOCK = 4         # in a block of 64 bits
MAX_BLOCKS = 1 << 24        # 128 MB of filters are broadcast at most
DOMINANCE = 5               # a form is at least so many times as frequent as its variant


def letter_runs(docs: DataFrame, min_letters: int = 6) -> DataFrame:
    """``doc_id`` and ``word`` for every run of at least ``min_letters`` Latin letters in ``text``.

    Only A to Z are lower-cased.  Null and empty texts have no runs.
    """
    upper = "".join(map(chr, range(65, 91)))
    runs = F.split(F.translate("text", upper, upper.lower()), f"[^{LETTERS}]+")
    return docs.select("doc_id", F.explode(runs).alias("word")).where(F.length("word") >= min_letters)


def group_spellings(words: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """One row per word of the vocabulary, with the more common word it is a variant of.

    ``words`` has a row per occurrence, in column ``word``.  The vocabulary holds the words
    of at least ``min_letters`` characters and ``min_count`` occurrences (``n``).  ``n_near``
    counts the words that differ by one inserted, deleted or replaced letter.  The most common
    of them (ties: first in code-point order) is the word's ``form``, with ``form_n``
    occurrences, if it occurs at least five times as often; else both are null.  ``root`` is
    reached by following forms to the last one.  Replacements are looked for among lower-case
    Latin letters.  Null words are ignored; an empty table gives an empty result.
    """
    spark = words.sparkSession
    folder = new_work_dir(spark, "spelling")
    counted = (words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
               .where(F.col("n") >= min_count))
    vocabulary = written(counted.mapInArrow(_with_hashes, "word STRING, n BIGINT, hash BIGINT, length INT"),
                         f"{folder}/words")
    filters = _fit_filters(vocabulary)
    hits = vocabulary.select("word", "hash").mapInArrow(_probe(spark, *filters), "hash BIGINT, near BIGINT").distinct()

    one = vocabulary.select("hash", F.struct("word", "n").alias("a"))
    other = vocabulary.select(F.col("hash").alias("near"), F.struct("word", "n").alias("b"))
    pairs = (hits.join(other, "near").join(one, "hash")
             .where(F.levenshtein("a.word", "b.word", 1) == 1).select("a", "b"))
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    best = (pairs.select(both.alias("p")).groupBy(F.col("p.a.word").alias("word"))
            .agg(F.count("*").alias("n_near"),
                 F.min(F.struct((-F.col("p.b.n")).alias("n"), F.col("p.b.word").alias("word"))).alias("best")))
    is_form = -F.col("best.n") >= DOMINANCE * F.col("n")
    forms = written(vocabulary.select("word", "n").join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.word")).alias("form"),
        F.when(is_form, -F.col("best.n")).alias("form_n")), f"{folder}/forms")
    return (forms.join(_roots(forms, min_count, folder), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def _roots(forms: DataFrame, min_count: int, folder: str) -> DataFrame:
    """``word`` and ``root`` of all words with a form: every step doubles how far a link reaches.

    Counts grow fivefold from word to form, which bounds the number of steps.
    """
    links = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    most = forms.agg(F.max("n")).first()[0] or min_count
    longest = math.log(most / min_count, DOMINANCE) + 1
    for step in range(math.ceil(math.log2(longest))):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = written(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                        f"{folder}/roots-{step}")
    return links


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, end to end, and how many each word has."""
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4").astype(np.uint64)
    return codes, pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)


def _placed(place: np.ndarray, letter: np.ndarray | np.uint64) -> np.ndarray:
    """A hash of a letter at a place; a word's hash is the XOR of those of its letters.

    Changing one letter then changes the hash by two terms.
    """
    return text.scramble(text.scramble(place.astype(np.uint64) + np.uint64(1)) ^ letter)


def _with_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text.slices(batches, "word"):
        codes, lengths = _letters(batch.column(0))
        starts = np.cumsum(lengths) - lengths
        place = np.arange(len(codes)) - np.repeat(starts, lengths)
        hashes = np.bitwise_xor.reduceat(_placed(place, codes), starts)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(hashes.view(np.int64)), pa.array(lengths.astype(np.int32))],
            ["word", "n", "hash", "length"])


def _block_and_bits(hashes: np.ndarray, length: np.ndarray, first: np.ndarray,
                    blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash in the filter of its length, and the four bits it sets there."""
    kind = np.minimum(length, LONGEST)
    block = first[kind] + (hashes >> np.uint64(32)) * blocks[kind] // np.uint64(1 << 32)
    bits = np.zeros(len(hashes), np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return block, bits


def _fit_filters(vocabulary: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bloom filters of all word lengths in one array, and each one's first block and size.

    Their size grows with the vocabulary up to ``MAX_BLOCKS``; beyond, more false hits go to
    the join, which removes them.
    """
    kind = F.least("length", F.lit(LONGEST))
    counts = np.zeros(LONGEST + 1)
    for r in vocabulary.groupBy(kind.alias("kind")).agg(F.count("*").alias("n")).collect():
        counts[r.kind] = r.n
    share = min(1.0, (MAX_BLOCKS - LONGEST - 1) * WORDS_PER_BLOCK / max(counts.sum(), 1))
    blocks = (np.ceil(counts * share / WORDS_PER_BLOCK)).astype(np.uint64)
    first = np.cumsum(blocks) - blocks

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, length = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            block, mask = _block_and_bits(hashes.view(np.uint64), length, first, blocks)
            yield pa.RecordBatch.from_arrays([pa.array(block.astype(np.int64)), pa.array(mask.view(np.int64))],
                                             ["block", "bits"])

    table = (vocabulary.select("hash", "length").mapInArrow(bits, "block BIGINT, bits BIGINT")
             .groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow())
    filters = np.zeros(int(blocks.sum()) + 1, np.uint64)
    filters[table["block"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return filters, first, blocks


def _probe(spark: SparkSession, filters: np.ndarray, first: np.ndarray, blocks: np.ndarray):
    shared = spark.sparkContext.broadcast(filters)

    def hits(hashes: np.ndarray, length: np.ndarray) -> np.ndarray:
        block, bits = _block_and_bits(hashes, length, first, blocks)
        some = blocks[np.minimum(length, LONGEST)] > 0
        return some & (shared.value[np.where(some, block, 0)] & bits == bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.slices(batches, "word", max_bytes=1 << 18):
            codes, lengths = _letters(batch.column(0))
            own = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            word = np.repeat(np.arange(len(lengths)), lengths)
            starts = np.cumsum(lengths) - lengths
            place = np.arange(len(codes)) - starts[word]
            letter = _placed(place, codes)
            without = own[word] ^ letter
            for new in REPLACEMENTS:
                low = np.flatnonzero(codes < new)
                near = without[low] ^ _placed(place[low], new)
                yield _pairs(own, word[low], near, hits(near, lengths[word[low]]))

            # Without letter k: the letters before it stay, those after it move one place down.
            before = np.bitwise_xor.accumulate(letter) ^ letter
            moved = np.bitwise_xor.accumulate(np.where(place > 0, _placed(np.maximum(place, 1) - 1, codes), 0))
            near = before ^ before[starts][word] ^ moved ^ moved[starts + lengths - 1][word]
            yield _pairs(own, word, near, hits(near, lengths[word] - 1))
    return run


def _pairs(own: np.ndarray, word: np.ndarray, near: np.ndarray, hit: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(own[word[hit]].view(np.int64)), pa.array(near[hit].view(np.int64))],
                                      ["hash", "near"])
