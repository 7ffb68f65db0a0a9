"""Find benchmark items in documents, allowing for a bounded number of edits.

An item with *k* errors allowed is cut into *k + 1* pieces: any occurrence with at most
*k* edits holds one piece unchanged.  One automaton finds all pieces of all items in a
single pass over a text; each place is then verified with Myers' bit-parallel edit
distance.  Texts are compared in lower case with runs of white space as one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.text import slices


def normalise(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """Offset and text of ``errors + 1`` pieces that together make up the item."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(item: str, text: str, most: int) -> tuple[int, int] | None:
    """Least edit distance of ``item`` to any part of ``text``, and where that part ends.

    Myers' algorithm: the differences down a column of the distance table are kept as
    bits of two integers.  None if every part is more than ``most`` edits away.
    """
    size = len(item)
    everywhere, last = (1 << size) - 1, 1 << size - 1
    matches: dict[str, int] = {}
    for i, character in enumerate(item):
        matches[character] = matches.get(character, 0) | 1 << i
    up, down, distance, best = everywhere, 0, size, None
    for end, character in enumerate(text, 1):
        match = matches.get(character, 0)
        diagonal = ((match & up) + up ^ up) | match | down
        right, left = down | ~(diagonal | up) & everywhere, up & diagonal
        distance += bool(right & last) - bool(left & last)
        right, left = right << 1 & everywhere, left << 1 & everywhere
        up, down = left | ~(diagonal | right) & everywhere, right & diagonal
        if distance <= most and (best is None or distance < best[0]):
            best = distance, end
    return best


class ItemFinder:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[tuple[int, str]], error_share: float):
        self.automaton = ahocorasick.Automaton()
        self.items = [(key, item, int(len(item) * error_share)) for key, item in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (_, item, errors) in enumerate(self.items):
            for offset, piece in pieces(item, errors):
                places.setdefault(piece, []).append((number, offset))
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()
        self.best_match = lru_cache(maxsize=1 << 14)(best_match)

    def find(self, text: str) -> dict[int, tuple[int, int]]:
        """Least distance of each item found in a normalised text, and where it ends."""
        found: dict[int, tuple[int, int]] = {}
        tried: set[tuple[int, int]] = set()
        for last, (size, places) in self.automaton.iter(text) if len(self.automaton) else ():
            for number, offset in places:
                _, item, errors = self.items[number]
                start = last + 1 - size - offset
                if found.get(number, (1, 0))[0] == 0 or (number, start) in tried:
                    continue
                tried.add((number, start))
                if text.startswith(item, max(start, 0)):
                    found[number] = 0, start + len(item)
                elif errors:
                    low = max(0, start - errors)
                    match = self.best_match(item, text[low:max(0, start + len(item) + errors)], errors)
                    if match and match[0] < found.get(number, (errors + 1, 0))[0]:
                        found[number] = match[0], low + match[1]
        return found


def find_items(docs: DataFrame, benchmark: DataFrame, error_share: float = 0.05,
               min_chars: int = 40, block_chars: int = 4 << 20) -> DataFrame:
    """Benchmark items that occur in documents: ``doc_id``, ``item_id``, ``distance``, ``match_end``.

    An item of *n* characters may occur with up to ``error_share * n`` edits.  There is
    one row per document and item, with the closest occurrence; ``match_end`` counts
    characters of the normalised text.  Items under ``min_chars`` characters, null ones
    included, say too little to be evidence and are skipped.  Repeated rows on either
    side give one row each.  The benchmark is taken in blocks of about ``block_chars``
    characters, each searched for in all documents, so no task holds more of it.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where(F.length("text") >= min_chars)
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = max(1, ceil(total / block_chars))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    result = None
    for block in range(n_blocks):
        own = [(r.item_id, normalise(r.text)) for r in items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()]
        shared = spark.sparkContext.broadcast([x for x in own if len(x[1]) >= min_chars])

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(shared.value, error_share)
            for batch in slices(batches):
                rows = [(doc, finder.items[number][0], distance, end)
                        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                        for number, (distance, end) in finder.find(normalise(text)).items()]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in zip(*rows)], ["doc_id", "item_id", "distance", "match_end"])

        found = docs.select("doc_id", "text").mapInArrow(
            search, f"doc_id {id_type}, item_id {item_type}, distance long, match_end long")
        result = found if result is None else result.union(found)
    return result
