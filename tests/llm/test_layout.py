"""Spelling groups, shards and whitening, each against a plain version over all rows."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline.llm import sharding, spelling, whitening


# ---------------------------------------------------------------- spelling

def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def expected_groups(counts):
    near = defaultdict(list)
    for a in counts:
        for b in counts:
            if one_edit(a, b):
                near[a].append(b)
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    root = {}
    for w in counts:
        root[w] = w
        while form[root[w]]:
            root[w] = form[root[w]]
    return {(w, form[w], root[w], counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_spelling_groups_equal_comparing_all_words(spark):
    rng = np.random.default_rng(5)
    base = ["analysis", "patient", "discharge", "élévation", "straße", "mississippi", "x" * 300, "x" * 301, "aaaaaa", "aaaaaaa"]
    counts = Counter({w: int(rng.integers(600, 900)) for w in base})
    for depth in (100, 20, 5):      # variants of variants, each much rarer
        for w in list(counts):
            for _ in range(4):
                i = int(rng.integers(len(w)))
                letter = "aeizà÷"[int(rng.integers(6))]
                v = [w[:i] + w[i + 1:], w[:i] + letter + w[i + 1:], w[:i] + letter + w[i:]][int(rng.integers(3))]
                if len(v) >= 6 and v not in counts:
                    counts[v] = depth + int(rng.integers(3))
    words = spark.createDataFrame(list(counts.items()) + [("seldom", 4), ("short", 50), (None, 9)], "word string, n int")
    got = spelling.group_spellings(words.select("word", F.explode(F.sequence(F.lit(1), "n"))))
    assert {tuple(r) for r in got.collect()} == expected_groups(counts)
    assert any(r[1] != r[2] for r in expected_groups(counts) if r[1])       # some chains are longer than one


def test_letter_runs_of_odd_texts(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1, "ÉCOLEs über-große\nabcdef7ghijkl 𝔘nicode"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(r.word for r in spelling.letter_runs(docs).collect()) == ["abcdef", "ghijkl", "nicode", "Écoles"]
    assert spelling.group_spellings(spelling.letter_runs(no_docs)).count() == 0
    assert spelling.group_spellings(spelling.letter_runs(odd_docs)).where("word = 'during'").count() == 0


# ---------------------------------------------------------------- shards

@pytest.mark.parametrize("bits,dimensions", [(4, 2), (3, 3), (1, 3), (3, 1)])
def test_curve_visits_each_cell_once_and_moves_one_step(spark, bits, dimensions):
    cells = spark.range(2 ** (bits * dimensions)).select(
        F.array(*[F.shiftright("id", bits * d).bitwiseAND(2 ** bits - 1).cast("int") for d in range(dimensions)]).alias("cell"))
    rows = cells.withColumn("place", sharding.hilbert_index("cell", bits, dimensions)).orderBy("place").collect()
    assert [r.place for r in rows] == list(range(len(rows)))
    assert all(sum(abs(x - y) for x, y in zip(a.cell, b.cell)) == 1 for a, b in zip(rows, rows[1:]))


def check_slots(rows, shards, n):
    places = defaultdict(list)
    for r in rows:
        places[r.shard].append(r.slot)
    assert len(rows) == n and set(places) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in places.values())
    sizes = [len(places[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1


def test_shards_are_even_and_narrow_in_every_dimension(spark):
    rng = np.random.default_rng(3)
    rows = [(int(a), float(b), f"site-{c:03d}", i % 7) for i, (a, b, c) in enumerate(
        zip(rng.integers(0, 10 ** 9, 4000), rng.normal(size=4000), rng.integers(0, 500, 4000)))]
    table = spark.createDataFrame(rows, "a long, b double, c string, shard int")
    got = sharding.assign_shards(table, ["a", "b", "c"], 64, run_rows=10).collect()
    check_slots(got, 64, 4000)
    by_shard = defaultdict(list)
    for r in got:
        by_shard[r.shard].append(r)
    for k in range(3):      # a filter on one value reads a quarter or so of all shards
        values = sorted(r[k] for r in rows)
        touched = [sum(min(r[k] for r in s) <= v <= max(r[k] for r in s) for s in by_shard.values()) for v in values[::97]]
        assert np.mean(touched) < 0.45 * 64


def test_shards_of_odd_rows(spark, odd_docs, no_docs):
    check_slots(sharding.assign_shards(odd_docs, ["score", "lang", "text"], 4).collect(), 4, odd_docs.count())
    assert sharding.assign_shards(no_docs, ["score", "lang"], 4).count() == 0
    equal = spark.createDataFrame([(date(2020, 1, 1), None)] * 100, "d date, s string")     # one cell, all rows alike
    check_slots(sharding.assign_shards(equal, ["d", "s"], 24, run_rows=7).collect(), 24, 100)
    with pytest.raises(ValueError, match="bits"):
        sharding.assign_shards(odd_docs, ["score", "lang"], 4, bits=9)


def test_written_shards_keep_all_rows(spark, odd_docs, tmp_path):
    got = sharding.write_shards(odd_docs, f"{tmp_path}/shards", ["score", "doc_id"], 3)
    check_slots(got.collect(), 3, odd_docs.count())
    assert sorted(map(str, got.select(odd_docs.columns).collect())) == sorted(map(str, odd_docs.collect()))


# ---------------------------------------------------------------- whitening

def test_block_products_are_exact():
    rng = np.random.default_rng(1)
    for x in [rng.integers(-300, 300, (1000, 7)), rng.integers(-2 ** 42, 2 ** 42, (65, 3)), np.full((3, 2), 5)]:
        ones = np.hstack([x, np.ones((len(x), 1), int)]).astype(object)
        assert (whitening.block_products(x) == ones.T @ ones).all()


def test_whitened_vectors_equal_a_plain_version(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(9000, 6)) @ rng.normal(size=(6, 6)) + 3).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + odd)],
                                  "id long, embedding array<double>, n string").repartition(3)
    rows = whitening.whiten(table, components=4).orderBy("id").collect()
    assert [r.id for r in rows] == list(range(9000))
    x = np.floor(64 * np.array(vectors)).astype(int)
    sums = x.sum(0)
    assert [int(r.deviation) for r in rows] == ((9000 * x - sums) ** 2).sum(1).tolist()
    white = np.array([r.whitened for r in rows])
    assert np.abs(white.T @ white / 9000 - np.eye(4)).max() < 1e-9 and rows[0].identity_error < 1e-9
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(rows[0].explained, values[:4] / values.sum())
    assert {r.n for r in rows} == {9000}


def test_vectors_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0])] * 3, "id long, embedding array<double>")
    assert [(r.n, r.deviation, r.whitened) for r in whitening.whiten(same).collect()] == [(3, 0, [])] * 3
    assert whitening.whiten(same.limit(0)).count() == 0
