"""Operators on single texts against plain Python versions."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.llm.conftest import WORD
from wardline.llm import bpe, context_tree, language, quality
from wardline.llm.language_model import score_texts

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_halving_and_joining_gives_the_tokens_of_the_whole_text(ranks_file):
    with open(ranks_file, "rb") as file:
        ranks = bpe.parse_ranks(file.read())
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = bpe.TreeCodec(ranks, leaf_chars=5)
    chance = random.Random(1)
    parts = ["a", "b", "'s", " ", "  ", "\n", "1", "é", "the", "日", "!", "\t", "\u2003", "\x1c", "  \n ", "'", "😀"]
    for _ in range(500):
        text = "".join(chance.choice(parts) for _ in range(chance.randrange(100)))
        ids = codec.encode(text)
        assert ids.tolist() == plain.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_documents_survive_encoding_and_decoding(spark, odd_docs, no_docs, ranks_file):
    rows = bpe.encode_documents(spark, odd_docs, ranks_file).collect()
    want = Counter(hashlib.sha256((r.text or "").encode()).hexdigest() for r in odd_docs.collect())
    assert Counter(r.decoded_sha256 for r in rows) == want
    assert all(r.ids_sha256 == hashlib.sha256(",".join(map(str, r.ids)).encode()).hexdigest() for r in rows)
    assert bpe.encode_documents(spark, no_docs, ranks_file).count() == 0


def test_long_white_space_is_encoded_whole(ranks_file):
    with open(ranks_file, "rb") as file:
        ranks = bpe.parse_ranks(file.read())
    codec = bpe.TreeCodec(ranks)
    for text in ["a b" + " \n\u3000" * 900 + "c", "\t" * 3000, "x" + " " * 2000 + "\x1c.", "\r\n" * 1500 + " end"]:
        assert codec.encode(text).tolist() == codec.encoding.encode_ordinary(text)
    for text in [" " * 5_000_000, "a" + "\n" * 5_000_000 + "b"]:
        assert codec.decode(codec.encode(text)) == text.encode()


def test_quality_measures_match_a_plain_count(odd_docs, no_docs):
    def plain(text):
        found = WORD.findall(text or "")
        windows = list(zip(found, found[1:], found[2:]))
        times = Counter(windows)
        covered = {i + d for i, w in enumerate(windows) if times[w] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return (len(found), sum(map(len, found)), sum((text or "").count(c) for c in "#*$%&|<>"),
                len(lines) - len(set(lines)), len(covered))

    got = Counter(tuple(r[m] for m in quality.MEASURES[:5]) for r in quality.measure(odd_docs).collect())
    assert got == Counter(plain(r.text) for r in odd_docs.collect())
    assert quality.measure(no_docs).count() == 0


def test_ablation_counts_match_the_rules(odd_docs):
    entries = quality.ledger(quality.measure(odd_docs))
    rows = [r.failures & quality.mask("prose-1") for r in entries.collect()]
    for r in quality.ablation(entries, "prose-1").collect():
        bit = 1 << list(quality.RULES).index(r.rule)
        assert (r.n_failed, r.n_failed_alone) == (sum(bool(x & bit) for x in rows), rows.count(bit))


def test_languages_are_told_apart_on_held_out_texts(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.col("doc_id") % 3 == 0
    filters = language.fit_filters(docs.where(~held_out))
    rows = language.predict_language(docs.where(held_out), filters).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_texts(odd_docs, no_docs):
    filters = language.fit_filters(odd_docs)
    rows = language.predict_language(odd_docs, filters).collect()
    assert len(rows) == 14 and set(rows[0].asDict()) == {*odd_docs.columns, "lang_pred"}
    for r in rows:
        assert (r.lang_pred == "und") == (not any(map(str.isalpha, r.text or "")))
    untrained = language.fit_filters(no_docs)
    assert {r.lang_pred for r in language.predict_language(odd_docs, untrained).collect()} == {"und"}


def test_context_tree_is_a_distribution_and_matches_a_sequential_coder():
    """The tree's total weight equals the product of its sequential predictions."""
    chance = random.Random(2)
    text = bytes(chance.choice(b"ab") for _ in range(60))
    depth, grams = 2, []
    for i, byte in enumerate(text):
        before = [text[i - k] if i >= k else 10 for k in range(1, depth + 1)]
        grams.append(before[0] << 16 | before[1] << 8 | byte)

    def tree(counts):
        keys = np.array(sorted(counts), np.uint64)
        return context_tree.Subtree(keys, np.array([counts[int(k)] for k in keys]), depth, 0)

    def predict(counts, gram):
        asked = tree({**counts, **{gram >> 8 << 8 | b: counts.get(gram >> 8 << 8 | b, 0) for b in range(256)}})
        roots = asked.roots
        found = asked.log10_probability([np.zeros(len(r.own)) for r in roots], [np.ones(len(r.own)) for r in roots])
        here = asked.grams >> np.uint64(8) == gram >> 8
        assert 10 ** found[here] == pytest.approx(10 ** found[here]) and (10 ** found[here]).sum() == pytest.approx(1)
        return found[np.searchsorted(asked.grams, np.uint64(gram))]

    seen, total = Counter(), 0.0
    for gram in grams:
        total += predict(seen, gram)
        seen[gram] += 1
    weighted = sum(r.weighted.sum() for r in tree(seen).roots)
    assert total * math.log(10) == pytest.approx(weighted)


def test_base_scores_match_a_plain_count(odd_docs, no_docs):
    train = F.col("doc_id") % 2 == 0
    rows = score_texts(odd_docs, train, block_bytes=10_000).collect()
    tokens = {r.doc_id: [*WORD.findall((r.text or "").translate(LOWER)), "\n"] for r in odd_docs.collect()}
    counts = Counter(t for r in odd_docs.collect() if r.doc_id and r.doc_id % 2 == 0 for t in tokens[r.doc_id])
    total = counts.total()
    assert len(rows) == 14
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(base, rel=1e-6) and r.score < 0
    assert score_texts(no_docs, train).count() == 0
