"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its frequent n-grams.  The filters share their
hash functions and are stored bit-sliced: slot *s* holds one bit per language.  One
lookup thus returns the set of languages that contain an n-gram.  Each language's
hits in a text are counted and corrected for the rate at which its filter answers
yes by mistake; the language with the largest corrected share wins.

An n-gram enters a filter if it makes up at least ``min_share`` of its language's
n-grams of that length.  At most ``1 / min_share`` of them can, so the filters have
the same bounded size whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.tables import written
from wardline.llm.text import slices, utf8
from wardline.session import new_work_dir

UNDETERMINED = "und"
ORDERS = (3, 5)
MAX_LANGUAGES = 64

_HASHES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)

#: Letters in lower case; everything else parts words.
_LETTER = np.full(256, 32, np.uint8)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageFilters:
    """One bit per language in each slot, and each language's false-positive rate."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_rate: np.ndarray


def _grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the n-grams of every text, and the text of each.

    Words are parted by one space, which belongs to the n-grams; none spans two texts.
    """
    empty, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    data, offsets = utf8(pc.binary_join_element_wise(empty, texts, empty, space))
    data = _LETTER[data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    keep[offsets[:-1]] = True
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))[keep]
    data = data[keep].astype(np.uint64)
    if len(data) < order:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    n = len(data) - order + 1
    codes = np.zeros(n, np.uint64)
    for i in range(order):
        codes = codes << np.uint64(8) | data[i:i + n]
    whole = text[:n] == text[order - 1:]
    return codes[whole] | np.uint64(order << 56), text[:n][whole]


def _slots_of(codes: np.ndarray, n_slots: int) -> list[np.ndarray]:
    shift = np.uint64(64 - int(n_slots).bit_length() + 1)
    return [((codes ^ codes >> np.uint64(29)) * h) >> shift for h in _HASHES]


def fit_filters(labelled: DataFrame, min_share: float = 2e-5, slot_bits: int = 20) -> LanguageFilters:
    """Build the filters from ``text`` and ``lang`` of all rows whose lang is not null.

    Counts cover every row.  They are summed within a task before they are shuffled,
    and only n-grams above ``min_share`` leave the executors.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for lang in pc.unique(batch.column("lang")).to_pylist():
                texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
                for order in ORDERS:
                    codes, _ = _grams(texts, order)
                    grams, counts = np.unique(codes, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(grams), pa.string()), pa.array([order] * len(grams), pa.int32()),
                         pa.array(grams.view(np.int64)), pa.array(counts)], ["lang", "order", "gram", "n"])

    counts = (labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
              .mapInArrow(count, "lang string, order int, gram long, n long")
              .groupBy("lang", "order", "gram").agg(F.sum("n").alias("n")))
    counts = written(counts, f"{new_work_dir(labelled.sparkSession, 'language')}/grams")
    totals = counts.groupBy("lang", "order").agg(F.sum("n").alias("total"))
    frequent = (counts.join(totals, ["lang", "order"])
                .where(F.col("n") >= min_share * F.col("total")).select("lang", "gram").toArrow())
    languages = tuple(sorted(pc.unique(frequent.column("lang")).to_pylist()))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{len(languages)} languages; a slot holds {MAX_LANGUAGES}")
    slots = np.zeros(1 << slot_bits, np.uint64)
    false_rate = np.zeros(len(languages))
    for i, lang in enumerate(languages):
        codes = frequent.filter(pc.equal(frequent.column("lang"), lang)).column("gram").to_numpy().view(np.uint64)
        own = np.zeros(len(slots), bool)
        for at in _slots_of(codes, len(slots)):
            own[at] = True
        slots[own] |= np.uint64(1 << i)
        false_rate[i] = own.mean() ** len(_HASHES)
    return LanguageFilters(languages, slots, false_rate)


def _scores(texts: pa.Array, filters: LanguageFilters) -> np.ndarray:
    """Corrected share of each text's n-grams that each language contains."""
    hits = np.zeros((len(texts), len(filters.languages)))
    total = np.zeros(len(texts))
    for order in ORDERS:
        codes, text = _grams(texts, order)
        total += np.bincount(text, minlength=len(texts))
        found = np.full(len(codes), ~np.uint64(0))
        for at in _slots_of(codes, len(filters.slots)):
            found &= filters.slots[at]
        ends = np.searchsorted(text, np.arange(len(texts) + 1))
        for i in range(len(filters.languages)):
            sums = np.concatenate([[0], np.cumsum(found >> np.uint64(i) & np.uint64(1), dtype=np.int64)])
            hits[:, i] += sums[ends[1:]] - sums[ends[:-1]]
    share = hits / np.maximum(total, 1)[:, None]
    return np.clip((share - filters.false_rate) / (1 - filters.false_rate), 0, 1)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def predict_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs``, from its text alone.

    A text that is null or has no letter gives ``und`` with score 0.  Ties go to the
    language that sorts first.  All columns of ``docs`` stay; columns already called
    ``lang_pred`` or ``score`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches):
            texts = batch.column("text")
            known = np.array([_has_letter(t) for t in texts.to_pylist()], bool)
            if model.languages:
                scores = _scores(texts, model)
                best = scores.argmax(axis=1)
                names = np.array(model.languages, object)[best]
                values = np.where(known, scores[np.arange(len(best)), best], 0.0)
            else:
                names, values = np.full(len(known), UNDETERMINED, object), np.zeros(len(known))
            names = np.where(known, names, UNDETERMINED)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(names.tolist(), pa.string()), pa.array(values)],
                [*kept, "lang_pred", "score"])

    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*kept).mapInArrow(predict, schema)
