"""Byte-level BPE encoding and decoding as a tree reduction.

Encoding is a monoid: a text is halved until its pieces are short, the pieces are
encoded, and neighbours are joined.  A join re-encodes a window around the seam,
growing it until both of its edges lie where a token boundary is certain; tokens
outside the window then cannot change.  A boundary is certain between a character
that is no white space and a following space or line break, because no match of the
split pattern spans that pair and none looks back.  Decoding concatenates up the tree.

Long runs of white space, where the split pattern would look back over the whole run, are cut
out first and encoded as the one piece that they are.

Long texts thus cost no more per byte than short ones, and each document is
independent, so a lost executor repeats only its own documents.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from wardline.llm.text import slices

#: Split pattern of the byte-level rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: What ``\s`` of the split pattern matches, a thousand times or more.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


class TreeCodec:
    """Encodes and decodes one text by halving and joining."""

    def __init__(self, ranks: dict[bytes, int], leaf_chars: int = 1 << 14):
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.space = tiktoken.Encoding("space", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        self.leaf_chars = leaf_chars
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.token_bytes[rank] = len(token)

    def encode(self, text: str) -> np.ndarray:
        parts, done = [], 0
        for run in LONG_SPACE.finditer(text):
            # The last character of a run belongs to what follows it.
            end = run.end() - (run.end() < len(text))
            parts += [self._encode(text, done, run.start()),
                      np.array(self.space.encode_ordinary(text[run.start():end]), np.int64)]
            done = end
        return np.concatenate([*parts, self._encode(text, done, len(text))])

    def _encode(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= self.leaf_chars:
            return np.array(self.encoding.encode_ordinary(text[start:end]), np.int64)
        middle = (start + end) // 2
        return self._join(text, start, middle, end,
                          self._encode(text, start, middle), self._encode(text, middle, end))

    def _join(self, text: str, start: int, middle: int, end: int,
              left: np.ndarray, right: np.ndarray) -> np.ndarray:
        reach = 16
        low, high = middle, middle
        while low > start and not (low < middle and certain_boundary(text, low)):
            low = next((i for i in range(low - 1, max(start, middle - reach), -1)
                        if certain_boundary(text, i)), max(start, middle - reach))
            reach *= 2
        reach = 16
        while high < end and not (high > middle and certain_boundary(text, high)):
            high = next((i for i in range(high + 1, min(end, middle + reach))
                         if certain_boundary(text, i)), min(end, middle + reach))
            reach *= 2
        window = np.array(self.encoding.encode_ordinary(text[low:high]), np.int64)
        return np.concatenate([
            left[:len(left) - self._tokens_in(left[::-1], text[low:middle])],
            window,
            right[self._tokens_in(right, text[middle:high]):]])

    def _tokens_in(self, tokens: np.ndarray, part: str) -> int:
        """How many leading tokens spell the bytes of ``part``."""
        size = len(part.encode())
        return int(np.searchsorted(np.cumsum(self.token_bytes[tokens[:size]]), size)) + 1 if size else 0

    def decode(self, tokens: np.ndarray) -> bytes:
        if len(tokens) <= self.leaf_chars:
            return self.encoding.decode_bytes(tokens.tolist())
        middle = len(tokens) // 2
        return self.decode(tokens[:middle]) + self.decode(tokens[middle:])


def certain_boundary(text: str, i: int) -> bool:
    """Whether a token always ends before character ``i`` of ``text``."""
    return text[i] in " \n" and not text[i - 1].isspace()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks of a ``.tiktoken`` file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def _codec(content: bytes) -> TreeCodec:
    return TreeCodec(parse_ranks(content))


def encode_documents(spark: SparkSession, docs: DataFrame, ranks_file: str,
                     with_ids: bool = True) -> DataFrame:
    """Token ids of every text, with digests that prove the round trip.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas), ``decoded_sha256`` (of the bytes that the ids decode to) and, with
    ``with_ids``, ``ids``.  A null text counts as empty and gives no tokens; repeated
    rows and null ids are encoded like any other; further columns are ignored.
    ``ranks_file`` is read here, so executors need no copy of it.
    """
    with open(ranks_file, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        decimal = [b"%d" % i for i in range(len(codec.token_bytes))]
        for batch in slices(batches):
            counts, ids_digests, text_digests, all_ids = [], [], [], []
            for text in batch.column("text").to_pylist():
                ids = codec.encode(text or "")
                counts.append(len(ids))
                joined = b",".join(map(decimal.__getitem__, ids.tolist()))
                ids_digests.append(hashlib.sha256(joined).hexdigest())
                text_digests.append(hashlib.sha256(codec.decode(ids)).hexdigest())
                if with_ids:
                    all_ids.append(ids.astype(np.int32))
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()),
                       pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns.append(pa.array(all_ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(encode, schema + (", ids array<int>" if with_ids else ""))
