"""Token counts against the tokenizers library, on made-up texts."""

import os
import random

import pytest

from aeolus.llm import token_counts

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.isfile(FILE), reason="needs the vocabulary files of TOKENIZER_DIR")
LETTERS = "aAbBthern'sd ΣσςİıßéÉé \n\t\x1c\x85​　123٣½ǅﬁ中あ한\U0001F600!?.,<|>_՘ᲉꟋ\x00\x7f­"


def texts() -> list:
    pick = random.Random(3)
    mixed = ["".join(pick.choices(LETTERS, k=pick.randint(0, 60))) for _ in range(3000)]
    marks = ["a<|endoftext|>b", "<|startoftext|><|endoftext|>", "<|ENDOFTEXT|>", "e<|endoftext|>́"]
    return [None, "", " \n", "the", "The", *marks, *mixed, "x" * 100_001, "ab" * 30_000 + " the end", "one word " * 20_000]


def test_counts_equal_the_library(spark):
    from tokenizers import Tokenizer
    library, rows = Tokenizer.from_file(FILE), list(enumerate(texts()))
    rows += [(3, "the"), (None, "no id"), (None, None)]  # repeated and missing ids
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, n_tokens int").repartition(5)
    got = token_counts.count_tokens(docs, token_counts.word_vocabulary(), limit=100)
    assert got.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    sizes = [len(e.ids) for e in library.encode_batch([t or "" for _, t in rows], add_special_tokens=False)]
    want = [(i, len((t or "").encode()), n, n > 100) for (i, t), n in zip(rows, sizes)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(docs, token_counts.word_vocabulary()).collect() == []


def test_forgotten_words_are_counted_again(monkeypatch):
    text, file = "the windmill turns and the grain becomes flour", token_counts.word_vocabulary()
    whole = token_counts.Counter(file).count(text)
    monkeypatch.setattr(token_counts, "KEPT_WORDS", 2)
    counter = token_counts.Counter(file)
    assert [counter.count(text) for _ in range(3)] == [whole] * 3 and len(counter.words) <= 2
