"""Remove lines that repeat an earlier line, exactly or with one character edited.

Equal lines meet by hash.  For near copies each line gives its deletion neighbourhood:
one hashed key per character left out.  Two lines differ by a substitution if they agree
after leaving out the same place, and by an insertion if one equals the other with a
character left out.  Within one key the earliest line stands for all, so no pairs of a
group are made; the edit distance is then verified on the lines themselves.

Only lines that can have a partner give neighbourhoods: after one edit, the first or the
last half of a line is still there unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.text import scramble, slices
from wardline.llm.tables import written
from wardline.session import new_work_dir

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_FACTOR, -1, 1 << 64))


def _powers(n: int) -> np.ndarray:
    powers = np.full(n, _FACTOR, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def neighbourhood(line: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``line`` whole and with each character left out, and the places left out.

    The whole line has place -1.  The hash is a polynomial over the characters, so a
    neighbourhood costs time in proportion to the line.
    """
    codes = scramble(np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _powers(len(codes)), dtype=np.uint64)])
    without = sums[:-1] + (sums[-1] - sums[1:]) * _INVERSE
    return scramble(np.append(sums[-1], without)), np.arange(-1, len(codes))


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``pos`` and ``line`` of every line that is not blank."""
    return (docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
            .where(F.rlike("line", F.lit(r"(?U)\S"))))


def _half_keys(length: str = "length(line)") -> str:
    """Hashes of the first and last half, for the half lengths that a line and its near copy share."""
    halves = f"array_distinct(array({length} div 2, ({length} - 1) div 2))"
    return (f"flatten(transform({halves}, n -> array(xxhash64('first', n, left(line, n)), "
            "xxhash64('last', n, right(line, n)))))")


def repeated_lines(docs: DataFrame, min_chars: int = 30) -> DataFrame:
    """``doc_id``, ``pos`` and ``near`` of every line that repeats an earlier one.

    Lines are ordered by ``doc_id``, then position.  ``near`` tells a line with one
    edit from an exact copy; only lines of ``min_chars`` characters or more are
    compared for it.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "lines")
    occurrences = written(_lines(docs).select("doc_id", "pos", F.xxhash64("line").alias("hash")),
                           f"{folder}/occurrences")
    first = F.struct("doc_id", "pos")
    distinct = written(occurrences.groupBy("hash").agg(F.min(first).alias("first"), F.count("*").alias("n")),
                        f"{folder}/distinct")

    long_lines = _lines(docs).where(F.length(F.trim("line")) >= min_chars)
    keys = (long_lines.select("doc_id", "pos", F.explode(F.expr(_half_keys())).alias("key"))
            .join(distinct.select("first.*"), ["doc_id", "pos"], "left_semi"))
    keys = written(keys, f"{folder}/halves")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    wanted = keys.join(shared, "key", "left_semi").select("doc_id", "pos").distinct()
    candidates = written(long_lines.join(wanted, ["doc_id", "pos"]).select("doc_id", "pos", "line"),
                          f"{folder}/candidates")
    near = _near_copies(candidates)

    exact = occurrences.join(distinct.where("n > 1"), "hash").where(first > F.col("first")).select(
        "doc_id", "pos", F.lit(False).alias("near"))
    gone = near.join(distinct.select(F.col("first.doc_id").alias("doc_id"), F.col("first.pos").alias("pos"), "hash"),
                     ["doc_id", "pos"]).select("doc_id", "pos", F.lit(True).alias("near"))
    return exact.union(gone)


def _near_copies(lines: DataFrame) -> DataFrame:
    """``doc_id`` and ``pos`` of distinct lines within one edit of an earlier one."""
    id_type = lines.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "line", max_bytes=1 << 20):
            hashes, places = zip(*map(neighbourhood, batch.column("line").to_pylist()))
            row = pa.array(np.repeat(np.arange(batch.num_rows), [len(h) for h in hashes]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(hashes).view(np.int64)), pa.array(np.concatenate(places).astype(np.int32)),
                 batch.column("doc_id").take(row), batch.column("pos").take(row)], ["key", "place", "doc_id", "pos"])

    variants = lines.mapInArrow(run, f"key long, place int, doc_id {id_type}, pos int")
    own = F.struct("doc_id", "pos")
    by_key, by_place = Window.partitionBy("key"), Window.partitionBy("key", "place")
    partners = (variants.withColumn("own", own)
                .withColumn("whole", F.min(F.when(F.col("place") < 0, F.col("own"))).over(by_key))
                .withColumn("shortened", F.min(F.when(F.col("place") >= 0, F.col("own"))).over(by_key))
                # Last, as rows that are dealt out by key alone suit this window too.
                .withColumn("same_place", F.min("own").over(by_place)))
    pairs = (partners.select("doc_id", "pos", "own", F.explode(F.array(
        "same_place", F.when(F.col("place") < 0, F.col("shortened")).otherwise(F.col("whole")))).alias("earlier"))
        .where(F.col("earlier") < F.col("own")).select("doc_id", "pos", "earlier").distinct())
    texts = lines.select(own.alias("earlier"), F.col("line").alias("earlier_line"))
    return (pairs.join(lines, ["doc_id", "pos"]).join(texts, "earlier")
            .where(F.levenshtein("line", "earlier_line", 1) >= 0).select("doc_id", "pos").distinct())


def remove_repeated_lines(docs: DataFrame, min_chars: int = 30) -> DataFrame:
    """``docs`` with every line removed from ``text`` that repeats an earlier line.

    Lines are parted by line breaks.  The earliest copy stays: that of the smallest
    ``doc_id``, then the first in the text.  A line of any length goes if an earlier
    line equals it.  Among lines of at least ``min_chars`` characters, one also goes if
    an earlier one is a character insertion, deletion or substitution away; in shorter
    lines one character often makes another word or number.  Blank lines part
    paragraphs and always stay.  No row is removed: a text may become empty.  Columns stay as they are, and ``removed_lines`` is added.
    Null texts, and rows with a null id, stay unchanged.  Of rows that repeat a
    ``doc_id``, each loses the same positions.
    """
    gone = (repeated_lines(docs, min_chars).groupBy(F.col("doc_id").alias("_doc"))
            .agg(F.collect_set("pos").alias("_gone")))
    names = [c for c in docs.columns if c != "removed_lines"]
    marked = docs.select(*names).join(gone, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, counts = [], []
            for text, positions in zip(batch.column("text").to_pylist(), batch.column("_gone").to_pylist()):
                if text is not None and positions:
                    skip = set(positions)
                    text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in skip)
                texts.append(text)
                counts.append(len(positions or ()))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in names),
                 pa.array(counts, pa.int64())], [*names, "removed_lines"])

    return marked.mapInArrow(run, docs.select(*names).schema.add("removed_lines", "long"))
