"""SimHash near-duplicate detection with multi-index hashing.

Two 64-bit fingerprints that differ in at most three bits differ in at most one bit in
one of their halves.  Each distinct fingerprint is therefore filed, per half, under the
half itself and under the half with each single bit left out: fingerprints meet in a
bucket exactly when that half lies within a Hamming ball of radius one.  Complete
distances are verified inside the buckets.

Equal fingerprints are merged first, so a group of copies enters the index once.  A
bucket gives a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.components import connected_components
from wardline.llm.tables import written
from wardline.llm.text import slices, spaced_words, utf8, words
from wardline.session import new_work_dir

SEED = 42


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fp``, the SimHash of the text's word shingles as a long.

    A-Z is lower-cased; shingles repeat as often as they occur and are hashed with
    XXH64.  A bit is set if it is set in over half of the hashes.  A text of fewer
    words is one shingle; a text without words, or null, has fingerprint zero.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(simhash(batch.column("text"), shingle_words).view(np.int64))],
                ["doc_id", "fp"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, fp long")


def simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    data, offsets = utf8(texts, lower=True)
    starts, ends, text = words(data, offsets)
    if not len(starts):
        return np.zeros(len(texts), np.uint64)
    spaced, at = spaced_words(data, starts, ends)
    spaced = spaced.tobytes()

    n_words = np.bincount(text, minlength=len(texts))
    size = np.minimum(n_words, shingle_words)[text]
    rank = np.arange(len(text)) - np.searchsorted(text, text)
    first = np.flatnonzero(rank + size <= n_words[text])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(spaced[a:b], SEED) for a, b in zip(
        at[first].tolist(), (at[first + size[first]] - 1).tolist())), np.uint64, len(first))

    owner = text[first]
    runs = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    bounds = np.append(runs, len(owner))
    result = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        ones = np.concatenate([[0], np.cumsum(hashes >> np.uint64(bit) & np.uint64(1), dtype=np.int64)])
        most = 2 * (ones[bounds[1:]] - ones[bounds[:-1]]) > np.diff(bounds)
        result[owner[runs]] |= most.astype(np.uint64) << np.uint64(bit)
    return result


def _filed(fps: DataFrame) -> DataFrame:
    """``bucket`` and ``fp``: both halves, whole and with each single bit left out.

    A bucket's number holds the half's side, the place of the bit left out (32: none)
    and the 32 bits.
    """
    left_out = """explode(flatten(transform(array(fp & 4294967295L, shiftrightunsigned(fp, 32)), (half, side) ->
        transform(sequence(0, 32), bit -> shiftleft(side * 64L + bit, 32)
                  | (half & ~shiftleft(if(bit = 32, 0L, 1L), bit % 32))))))"""
    return fps.select(F.expr(left_out).alias("bucket"), "fp")


def link(fps: DataFrame, max_bits: int = 3) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct ``fp`` within ``max_bits`` of each other.

    ``max_bits`` may be 0 to 3.  A task holds one bucket at a time: eight bytes for
    each distinct fingerprint that shares 31 bits.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("balls of radius one in two halves find at most 3 differing bits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets, members in whole_buckets(batches):
            edges = spanning_edges(buckets, members, max_bits)
            if len(edges):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(edges[:, i].view(np.int64)) for i in (0, 1)], ["a", "b"])

    return (_filed(fps).repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(run, "a long, b long").distinct())


def whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted rows regrouped so that no bucket is cut, without singletons."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        buckets, members = batch.column("bucket").to_numpy(), batch.column("fp").to_numpy().view(np.uint64)
        cut = int(np.searchsorted(buckets, buckets[-1]))
        if cut or (held and held[-1][0][-1] != buckets[0]):
            held.append((buckets[:cut], members[:cut]))
            yield _shared(held)
            held = []
        held.append((buckets[cut:], members[cut:]))
    if held:
        yield _shared(held)


def _shared(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    buckets, members = (np.concatenate(x) for x in zip(*parts))
    same = np.append(False, buckets[1:] == buckets[:-1])
    keep = same | np.append(same[1:], False)
    return buckets[keep], members[keep]


def spanning_edges(buckets: np.ndarray, members: np.ndarray, max_bits: int) -> np.ndarray:
    """Edges within each bucket that keep together what links connect there."""
    starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1])) if len(buckets) else np.zeros(0, int)
    sizes = np.diff(np.append(starts, len(buckets)))
    pairs = starts[sizes == 2]
    near = np.bitwise_count(members[pairs] ^ members[pairs + 1]) <= max_bits
    edges = [np.stack([members[pairs], members[pairs + 1]], axis=1)[near]]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        apart, reached = members[start:start + size], []
        while len(apart) or reached:
            if not reached:
                reached, apart = [apart[0]], apart[1:]
            centre = reached.pop()
            close = np.bitwise_count(apart ^ centre) <= max_bits
            if close.any():
                found = apart[close]
                edges.append(np.stack([np.full(len(found), centre), found], axis=1))
                reached.extend(found)
                apart = apart[~close]
            elif not len(apart):
                break
    return np.concatenate(edges)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` in 16 hex digits and ``component_id`` for every row.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints that differ
    in at most ``max_bits`` bits; alone, a document is its own component.  Rows with a
    null id get a fingerprint and the component of their fingerprint, and never name
    one.  Repeated rows share a component.  An empty table gives no rows.
    """
    marked = written(fingerprints(docs, shingle_words),
                     f"{new_work_dir(docs.sparkSession, 'simhash')}/fingerprints")
    groups = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    joined = connected_components(link(groups.select("fp"), max_bits))
    groups = groups.join(joined.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_fp = groups.join(smallest, "component").select("fp", "component_id")
    return marked.join(of_fp, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
