"""Score texts with a context-tree weighting model learned from the corpus.

A text is read as its lower-cased words, a space after each, and an end mark.  The model
predicts every byte from up to five bytes before it (see ``context_tree``).

Neither the model nor the vocabulary is held in one place.  Documents are dealt into
blocks of bounded size.  A block asks once for each distinct gram and word it contains;
the requests, summed, are also the training counts.  Context trees are computed per pair
of nearest bytes, and the answers are joined back to the blocks that asked.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.context_tree import Subtree
from wardline.llm.text import IS_SPACE, slices, utf8, word_hashes, words
from wardline.llm.tables import written
from wardline.session import new_work_dir

DEPTH = 5
END = 10
_WORD = np.uint64(1 << 62)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The gram of every byte of the texts, end marks included, and how many each text has."""
    n = len(texts)
    # Each text is followed by line breaks: one may part its last word from what follows,
    # the others are the end mark and the context of the next text's first bytes.
    padding = pa.scalar("\n" * (DEPTH + 1), pa.large_string())
    empty = pa.scalar("", pa.large_string())
    data, offsets = utf8(pc.binary_join_element_wise(
        pc.fill_null(texts.cast(pa.large_string()), ""), empty, padding), lower=True)
    inside = ~IS_SPACE[data]
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    marks = (offsets[1:, None] - np.arange(DEPTH, 0, -1)).ravel()
    keep[marks] = True
    data = np.where(inside, data, np.uint8(32))
    data[marks] = END
    sizes = np.add.reduceat(keep, offsets[:-1], dtype=np.int64) if n else np.zeros(0, np.int64)

    stream = np.concatenate([np.full(7, END, np.uint8), data[keep]])
    last_eight = np.ndarray(len(stream) - 7, "<u8", stream, strides=(1,))
    context = last_eight >> np.uint64(8 * (7 - DEPTH)) & np.uint64((1 << 8 * DEPTH) - 1)
    grams = context << np.uint64(8) | last_eight >> np.uint64(56)
    real = np.ones(len(grams), bool)
    ends = np.cumsum(sizes)
    real[(ends[:, None] - np.arange(1, DEPTH)).ravel()] = False
    return grams[real], sizes - (DEPTH - 1)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The key of every word of the texts, and its text."""
    data, offsets = utf8(texts, lower=True)
    starts, ends, text = words(data, offsets)
    return word_hashes(data, starts, ends) >> np.uint64(2) | _WORD, text


def _requests(block: pa.Table) -> pa.Table:
    """Distinct keys of a block, with how often its training texts hold each."""
    found, sums = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for train in (True, False):
        for batch in slices(block.filter(pc.equal(block.column("train"), train)).to_batches()):
            for keys in (_grams(batch.column("text"))[0], _tokens(batch.column("text"))[0]):
                unique, counts = np.unique(keys, return_counts=True)
                found.append(unique)
                sums.append(counts * train)
    keys, place = np.unique(np.concatenate(found), return_inverse=True)
    counts = np.bincount(place, weights=np.concatenate(sums), minlength=len(keys)).astype(np.int64)
    number = np.full(len(keys), block.column("block")[0].as_py(), np.int32)
    return pa.table({"block": number, "key": keys.view(np.int64), "n": counts})


def _subtree(table: pa.Table) -> Subtree:
    grams = table.column("key").to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return Subtree(grams[order], table.column("n").to_numpy()[order], DEPTH, 2)


def _root_weights(table: pa.Table) -> pa.Table:
    roots = _subtree(table).roots
    return pa.table({
        "near": np.concatenate([r.context >> np.uint64(8) for r in roots]).astype(np.int32),
        "node": np.concatenate([r.bits | np.uint64(1 << i) for i, r in enumerate(roots)]).astype(np.int32),
        "weighted": np.concatenate([r.weighted for r in roots])})


def _short_contexts(grams: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """What contexts of at most one byte settle, by nearest byte and node.

    Both tables that reach this process have at most 256 x 256 rows.
    """
    pairs = (grams.groupBy(F.expr("shiftright(key, 40) * 256 + (key & 255)").alias("gram"))
             .agg(F.sum("n").alias("n")).orderBy("gram").toArrow())
    beneath = np.zeros((256, 256))
    sums = (grams.groupBy("near").applyInArrow(_root_weights, "near int, node int, weighted double")
            .groupBy("near", "node").agg(F.sum("weighted").alias("weighted")).toArrow())
    beneath[sums.column("near").to_numpy(), sums.column("node").to_numpy()] = sums.column("weighted").to_numpy()

    keys, counts = pairs.column("gram").to_numpy().astype(np.uint64), pairs.column("n").to_numpy()
    places = [(n.context.astype(int), (n.bits | np.uint64(1 << i)).astype(int))
              for i, n in enumerate(Subtree(keys, counts, 1, 1).roots)]
    tree = Subtree(keys, counts, 1, 0, [beneath[at] for at in places])
    ones, rests = tree.carry([np.zeros(len(r.own)) for r in tree.roots], [np.ones(len(r.own)) for r in tree.roots])
    mixed, left = np.zeros((256, 256)), np.ones((256, 256))
    for at, one, rest in zip(places, ones, rests):
        mixed[at], left[at] = one, rest
    return mixed, left


def _gram_values(grams: DataFrame) -> DataFrame:
    """``key`` and ``value``, the log10 probability, of every gram."""
    short = grams.sparkSession.sparkContext.broadcast(_short_contexts(grams))

    def run(table: pa.Table) -> pa.Table:
        tree = _subtree(table)
        at = [((r.context >> np.uint64(8)).astype(int), (r.bits | np.uint64(1 << i)).astype(int))
              for i, r in enumerate(tree.roots)]
        mixed, left = short.value
        value = tree.log10_probability([mixed[x] for x in at], [left[x] for x in at])
        return pa.table({"key": tree.grams.view(np.int64), "value": value.astype(np.float32)})

    return grams.groupBy("near").applyInArrow(run, "key long, value float")


def _gram_sums(grams: np.ndarray, sizes: np.ndarray, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each text, the sum of the values of its grams."""
    # A gram leaves 16 bits free, which hold its text: sorting then needs no index.
    queries = np.sort(grams << np.uint64(16) | np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes))
    grams = queries >> np.uint64(16)
    first = np.append(True, grams[1:] != grams[:-1])
    found = values[np.searchsorted(keys, grams[first])]
    text = (queries & np.uint64(0xFFFF)).astype(np.int64)
    return np.bincount(text, weights=found[np.cumsum(first) - 1], minlength=len(sizes))


def score_texts(docs: DataFrame, train: Column, block_bytes: int = 16 << 20) -> DataFrame:
    """Score every whole text; learn from the rows where ``train`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens that occur
    in training), ``train_tokens``, ``base_score`` (log10 probability under smoothed
    token counts), ``score`` (log10 probability under the context-tree model) and
    ``bits_per_byte``.  A null text counts as empty: one end.  A null ``train`` counts
    as false.  Repeated rows are scored, and counted, each; an empty table gives no rows.
    Words are told apart by a 64-bit hash.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = math.ceil((size + 1) / block_bytes)
    docs = docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int").alias("block"))
    folder = new_work_dir(spark, "language-model")
    requests = written(docs.groupBy("block").applyInArrow(_requests, "block int, key long, n long"),
                        f"{folder}/requests")
    totals = written(requests.groupBy("key").agg(F.sum("n").alias("n")), f"{folder}/totals")
    is_word = F.col("key") >= int(_WORD)
    counted = totals.where(is_word).agg(F.coalesce(F.sum("n"), F.lit(0)), F.expr("count_if(n > 0)")).first()
    ends = docs.where("train").count()
    n_train, n_distinct = counted[0] + ends, counted[1] + (ends > 0)
    floor = math.log10(n_train + 0.5 * (n_distinct + 1))
    grams = totals.where(~is_word).withColumn("near", F.shiftright("key", 32).cast("int"))
    values = _gram_values(grams).union(totals.where(is_word).select("key", F.col("n").cast("float")))
    answers = requests.select("block", "key").join(values, "key")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        keys = found.column("key").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        keys, value = keys[order], found.column("value").to_numpy()[order].astype(float)
        count = np.maximum(value, 0)
        token_values = [np.log10(count + 0.5) - floor, (count > 0).astype(float)]
        parts = []
        for batch in slices(block.to_batches()):
            n = batch.num_rows
            grams, sizes = _grams(batch.column("text"))
            model = _gram_sums(grams, sizes, keys, value)
            tokens, text = _tokens(batch.column("text"))
            place = np.searchsorted(keys, tokens)
            base, known = (np.bincount(text, weights=v[place], minlength=n) for v in token_values)
            parts.append(pa.table({
                "doc_id": batch.column("doc_id"),
                "n_tokens": np.bincount(text, minlength=n) + 1,
                "n_known": known.astype(np.int64) + (ends > 0),
                "train_tokens": np.full(n, n_train, np.int64),
                "base_score": base + math.log10(ends + 0.5) - floor,
                "score": model,
                "bits_per_byte": -model * math.log2(10) / sizes}))
        return pa.concat_tables(parts)

    return docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double, bits_per_byte double")
