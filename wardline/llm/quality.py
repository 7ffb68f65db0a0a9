"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document and leaves one bit; the measurements it
used are stored beside it.  A policy is a versioned set of rules, applied to the
ledger as a bit mask, so trying another policy or leaving out a rule never reads the
texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.text import per_text, scramble, slices, utf8, word_hashes, words

#: Rule name to failure condition over the measurements; the position is the bit.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "short_words": "2 * word_chars < 5 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "capitals": "2 * n_capitals > n_letters",
    "no_letters": "10 * n_letters < 5 * word_chars",
}

#: Rules of each policy version; a new version is a new entry.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("few_words", "repeated_words"),
    "prose-1": tuple(RULES),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_letters", "n_capitals")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_LETTER = _CAPITAL.copy()
_LETTER[97:123] = True
_LETTER[0xC0:] = True  # the first byte of every letter beyond ASCII
_CHARACTER = np.ones(256, bool)
_CHARACTER[0x80:0xC0] = False


def _measure(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = utf8(texts)
    n = len(texts)
    starts, ends, text = words(data, offsets)

    def count(kind: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    characters = np.concatenate([[0], np.cumsum(_CHARACTER[data], dtype=np.int64)])
    n_lines, n_dup_lines = _lines(texts)
    return {
        "n_words": np.bincount(text, minlength=n),
        "word_chars": per_text(characters[ends] - characters[starts], text, n),
        "n_symbols": count(_SYMBOL),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _repeated_words(word_hashes(data, starts, ends), text, n),
        "n_lines": n_lines,
        "n_letters": count(_LETTER),
        "n_capitals": count(_CAPITAL),
    }


def _repeated_words(word: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Words that lie in a three-word window found at least twice in their text.

    Windows are compared by 64-bit hashes that include the text's index.
    """
    if len(word) < 3:
        return np.zeros(n_texts)
    window = scramble(scramble(word[:-2] + text[:-2].astype(np.uint64)) ^ word[1:-1])
    window = scramble(window ^ word[2:])
    whole = text[:-2] == text[2:]
    ordered = np.sort(window[whole])
    twice = np.append(np.unique(ordered[1:][ordered[1:] == ordered[:-1]]), np.uint64(2**64 - 1))
    repeated = whole & (twice[np.searchsorted(twice, window)] == window)
    covered = np.zeros(len(word), bool)
    for shift in range(3):
        covered[shift:len(word) - 2 + shift] |= repeated
    return per_text(covered, text, n_texts)


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lines that hold a word, and those among them that equal an earlier line."""
    lines = np.zeros(len(texts), np.int64)
    repeats = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts.to_pylist()):
        full = [x for x in (text or "").split("\n") if x.strip(" \t\n\r\v\f")]
        lines[i], repeats[i] = len(full), len(full) - len(set(full))
    return lines, repeats


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measurements of every whole text, as longs.

    A null text measures like an empty one.  Repeated rows and null ids are measured
    like any other; further columns of ``docs`` are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = _measure(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(found[m].astype(np.int64)) for m in MEASURES)],
                ["doc_id", *MEASURES])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, " + ", ".join(f"{m} long" for m in MEASURES))


def ledger(measured: DataFrame) -> DataFrame:
    """Add ``failures``: bit *i* is set where rule *i* of ``RULES`` fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
            for i, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def mask(policy: str) -> int:
    """The failure bits that ``policy`` heeds."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row satisfies ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents it fails, and those only it fails.

    Documents are first counted per failure mask, of which there are at most two to
    the number of rules, so no text or document is read again for any rule.
    """
    heeded = mask(policy)
    masks = (entries.groupBy(F.col("failures").bitwiseAND(F.lit(heeded)).alias("failed"))
             .agg(F.count("*").alias("n")))
    rules = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, name in enumerate(RULES) if heeded >> i & 1))
    return (masks.select("failed", "n", F.inline(rules))
            .groupBy("rule")
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_failed_alone")))
