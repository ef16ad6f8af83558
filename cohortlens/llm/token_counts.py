"""Token counts with a whole-token shortcut.

A byte-level BPE tokenizer first splits a text into words and then merges
each word on its own.  Most words are whole vocabulary entries.  Once per
process, every entry is encoded alone; those that come back as one token are
proven, and their occurrences count 1 without any merging.  Only other words
go through the merges, each distinct one once while it stays in the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import map_batches, read, slices, text_bytes, tokenizer_file
from cohortlens.llm.token_ids import SPLIT, byte_of_symbol, encode, fast_encoding, special_tokens, tokenizer

REMEMBERED_WORDS = 600_000
LONG_WORD = 10_000

# Letters, digits and spaces on which regex and the tokenizer's own splitter
# agree: Latin to Cyrillic, general punctuation, CJK, kana and Hangul.  Texts
# with other characters are counted by the tokenizer itself.
SHORTCUT_TEXT = regex.compile(
    r"[\u0000-ԯ -⁯　-ヿ一-鿿가-힣]*")


@cache
def proven_words(path: str) -> frozenset[str]:
    """Vocabulary strings that encode alone as exactly one token."""
    symbols, words = byte_of_symbol(), []
    for token in tokenizer(path).get_vocab(False):
        try:
            words.append(bytes(symbols[c] for c in token).decode())
        except (KeyError, UnicodeDecodeError):
            continue  # a piece of a character is never a whole word
    encoded = tokenizer(path).encode_batch_fast(words, add_special_tokens=False)
    return frozenset(w for w, e in zip(words, encoded) if len(e.ids) == 1)


class WordSizes(dict):
    """Tokens of each word: 1 for the proven ones, merged when first met for others."""

    def __init__(self, path: str):
        super().__init__(dict.fromkeys(proven_words(path), 1))
        self.path, self.merge = path, fast_encoding(path).encode_ordinary

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
            self.update(dict.fromkeys(proven_words(self.path), 1))
        self[word] = size = len(self.merge(word) if len(word) < LONG_WORD else encode(word, self.path))
        return size


class Counter:
    """Counts the tokens of whole texts."""

    def __init__(self, path: str):
        self.path, self.split, self.sizes = path, regex.compile(SPLIT), WordSizes(path)
        self.special = sorted(special_tokens(path), key=len, reverse=True)

    def count(self, text: str) -> int:
        if not SHORTCUT_TEXT.fullmatch(text):
            return len(encode(text, self.path))
        parts = [text]
        if any(s in text for s in self.special):
            parts = regex.split("|".join(map(regex.escape, self.special)), text)
        size = self.sizes.__getitem__
        return len(parts) - 1 + sum(sum(map(size, self.split.findall(part))) for part in parts)


@cache
def _counter(path: str) -> Counter:
    return Counter(path)


def _count(batches: Iterator[pa.RecordBatch], tokenizer_path: str) -> Iterator[pa.RecordBatch]:
    counter = _counter(tokenizer_path)
    for batch in batches:
        for rows in slices(batch, "content"):
            content = rows.column("content")
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id").cast(pa.int64()), pc.binary_length(content).cast(pa.int64()),
                pa.array([counter.count(c.decode()) for c in content.to_pylist()], pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every whole text.

    The counts equal the tokenizer's own, special strings in a text included,
    none added.  A null text is empty and has none.  One row per row of docs;
    other columns are not read.
    """
    return map_batches(docs.select("doc_id", text_bytes().alias("content")), _count,
                       "doc_id long, n_bytes long, n_tokens long", tokenizer_path=tokenizer_path)


def token_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count every document's tokens and mark those above 1024."""
    counts = count_tokens(read(spark, table_dir, "documents"), tokenizer_file())
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)
