"""Token counts of texts under a byte-pair vocabulary, without making the tokens.

A word starts as one symbol for each byte.  A heap holds its neighbouring pairs that the
vocabulary merges, and a linked list the symbols still there: the pair of lowest rank is
merged again and again until none is left.  Every merge saves one token, so a word has as
many tokens as bytes less merges.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.llm.arrays import code_points
from aeolus.llm.text import read_documents

WORD_END = "</w>"
KEPT_WORDS = 500_000  # counts that a Python worker remembers, some 80 MB
LONGEST_KEPT = 64     # characters of a word worth remembering


@cache
def unassigned() -> np.ndarray:
    """For every code point, whether Python's Unicode tables lack it; the tokenizer's may know it."""
    return np.fromiter((unicodedata.category(chr(c)) == "Cn" for c in range(0x110000)), dtype=bool, count=0x110000)


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else the next free one from 256 on."""
    prints = [33 <= b <= 126 or 161 <= b <= 255 and b != 173 for b in range(256)]
    return [chr(b) if prints[b] else chr(256 + prints[:b].count(False)) for b in range(256)]


class WordCounts(dict):
    """Tokens of each word, counted when first asked for."""

    def __init__(self, model: dict):
        ids, letters = model["vocab"], byte_letters()
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.inside, self.last = ([ids[x + end] for x in letters] for end in ("", WORD_END))
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]

    def __missing__(self, word: str) -> int:
        n = self.count(word.encode())
        if len(word) <= LONGEST_KEPT:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = n
        return n

    def count(self, word: bytes) -> int:
        """Number of tokens of ``word``; takes n log n steps for n bytes."""
        symbols = [self.inside[b] for b in word[:-1]] + [self.last[word[-1]]]
        n = left = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i) for i in range(n - 1) if (rank := self.ranks.get((symbols[i], symbols[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if j == n or self.ranks.get((symbols[i], symbols[j])) != rank:
                continue  # one of the two has been merged since
            symbols[i], symbols[j], after[i], left = self.merged[rank], None, after[j], left - 1
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (rank := self.ranks.get((symbols[a], symbols[b]))) is not None:
                    heapq.heappush(heap, (rank, a))
        return left


class Counter:
    """Counts the tokens of texts as the tokenizer in ``file`` (its JSON text) would make them."""

    def __init__(self, file: str):
        import regex
        from tokenizers import Tokenizer
        settings = json.loads(file)
        self.library = Tokenizer.from_str(file)
        self.words = WordCounts(settings["model"])
        self.word = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        marks = [regex.escape(token["content"]) for token in settings["added_tokens"]]
        self.mark = regex.compile("|".join(marks) or r"(?!)")

    def split(self, text: str) -> list[str]:
        """The words of ``text``, in lower case."""
        if text.isascii() or not unassigned()[code_points(text)].any():
            # A capital sigma is lowered by itself, whatever stands around it.
            return self.word.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        plain = self.library.normalizer.normalize_str(text)
        return [plain[start:end] for _, (start, end) in self.library.pre_tokenizer.pre_tokenize_str(plain)]

    def count(self, text: str | None) -> int:
        parts = self.mark.split(text or "")  # every mark between them is one token
        return len(parts) - 1 + sum(sum(map(self.words.__getitem__, self.split(part))) for part in parts)


@cache
def counter(file: str) -> Counter:
    """One counter for all tasks of a Python worker, so that common words are counted once."""
    return Counter(file)


def count_tokens(docs: DataFrame, file: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for every row of ``docs``.

    ``file`` is the JSON text of a lower-casing byte-level vocabulary with word ends.  Null and
    empty texts have no token.  A special token's string inside a text is one token.  Repeated
    rows and doc_ids, null ones too, each give their own row; only doc_id and text are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(file)  # the vocabulary's size, whatever the table's

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(shared.value).count
        for batch in source:
            counts = pa.array([count(text.as_py()) for text in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), counts], names=["doc_id", "n_bytes", "n_tokens"])

    text, kind = F.col("text").cast("string"), docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), text.alias("text"))
    return counted.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


def word_vocabulary(folder: str | None = None) -> str:
    """The vocabulary with word ends in ``folder`` (default: the environment's TOKENIZER_DIR), read once where the job starts."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 2,048."""
    return count_tokens(read_documents(spark, tables_dir), word_vocabulary())
