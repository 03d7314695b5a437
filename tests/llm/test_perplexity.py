"""The n-gram model against a plain one held in dictionaries, and its verdicts on made-up text."""

import math
import random
from collections import Counter, defaultdict

import pytest

from aeolus.llm import perplexity
from aeolus.llm.perplexity import ALPHABET, ORDER, PAD


def sentences(seed: int, count: int, syllables: list[str]) -> list[str]:
    """Made-up sentences that begin with a capital and end with a stop."""
    pick = random.Random(seed)
    words = [["".join(pick.choices(syllables, k=pick.choice([1, 2, 3]))) for _ in range(pick.randint(4, 8))] for _ in range(count)]
    return [" ".join(w).capitalize() + "." for w in words]


LATIN, CYRILLIC = ["ba", "ko", "mi", "ru", "ten"], ["ба", "ко", "ми", "ру", "тен"]


class PlainModel:
    """Interpolated modified Kneser-Ney, one character at a time."""

    def __init__(self, texts: list[str]):
        full = Counter((PAD + t)[i:i + ORDER] for t in texts for i in range(len(t)))
        self.counts = {ORDER: full}
        for length in range(ORDER - 1, 0, -1):
            self.counts[length] = Counter(g[1:] for g in self.counts[length + 1])
        self.discounts, self.after = {}, defaultdict(list)
        for length, counts in self.counts.items():
            often = Counter(counts.values())
            n = [max(1, often[i]) for i in range(1, 5)]
            y = n[0] / (n[0] + 2 * n[1])
            self.discounts[length] = [max(0.05, min(i + 0.95, i + 1 - (i + 2) * y * n[i + 1] / n[i])) for i in range(3)]
            for gram, count in counts.items():
                self.after[gram[:-1]].append(count)

    def chance(self, gram: str) -> float:
        if not gram:
            return 1 / ALPHABET
        discounts, after, count = self.discounts[len(gram)], self.after.get(gram[:-1]), self.counts[len(gram)][gram]
        if not after:
            return self.chance(gram[1:])
        taken = sum(discounts[min(n, 3) - 1] for n in after)
        return ((count - discounts[min(count, 3) - 1] if count else 0) + taken * self.chance(gram[1:])) / sum(after)

    def perplexity(self, text: str) -> float:
        whole = PAD + text
        return math.exp(-sum(math.log(self.chance(whole[i:i + ORDER])) for i in range(len(text))) / len(text))


@pytest.mark.parametrize("common", [1, 50, 1 << 18])
def test_perplexity_equals_a_plain_model(spark, common):
    good = [" ".join(sentences(i, 5, LATIN if i % 2 else CYRILLIC)) for i in range(12)] + ["a", "  ", "\U0001F600 b"]
    others = ["", None, "z", "ZZZZ \U0001F601 漢字", "ko " * 300, " ".join(sentences(50, 3000, LATIN)), good[0], good[0]]
    table = spark.createDataFrame(list(enumerate(good + others)), "doc_id int, text string").selectExpr("*", "'xx' AS lang")
    labels = spark.createDataFrame([(i, int(i < len(good))) for i in range(len(good) + 3)] * 2, "doc_id int, quality int")
    plain = PlainModel(good)
    assert math.isclose(sum(plain.chance("ba k" + c) for c in {g[-1] for g in plain.counts[1]})
                        + (ALPHABET - len(plain.counts[1])) * plain.chance("ba k\x01"), 1)
    model = perplexity.train(perplexity.trusted_texts(table, labels))
    got = {r.doc_id: r.perplexity for r in perplexity.add_perplexity(table, model, common).collect()}
    want = {i: plain.perplexity(t) if t else None for i, t in enumerate(good + others)}
    assert got == {i: p if p is None else pytest.approx(p, rel=1e-9) for i, p in want.items()}


def test_unusual_text_is_rejected_in_every_script(spark):
    good = [(i, " ".join(sentences(i, 20, (LATIN, CYRILLIC)[i % 2])), ("xx", "yy")[i % 2], 1) for i in range(200)]

    def shuffled(text: str, seed: int, unit: str | None) -> str:
        parts = text.split(unit) if unit else list(text)
        random.Random(seed).shuffle(parts)
        return (unit or "").join(parts)

    bad = [(1000 + i, shuffled(text, i, " " if i % 4 < 2 else None), lang, 0) for i, text, lang, _ in good[:20]]
    odd = [(None, good[0][1], "xx", 0), (None, bad[0][1], "xx", 0), (2000, None, None, 0), (2001, "", "xx", 0), good[1]]
    table = spark.createDataFrame(good + bad + odd, "doc_id long, text string, lang string, quality int").selectExpr("*", "1 AS kept", "2 AS digest", "3 AS gram")
    kept = [r.doc_id for r in perplexity.rate(table, table).where("kept").collect()]
    assert len([i for i in kept if i is not None and i < 200]) >= 199 and not [i for i in kept if i is not None and i >= 1000]
    assert kept.count(None) == 1 and kept.count(1) == 2
    rows = perplexity.keep_usual(table, table)
    assert rows.columns == table.columns and sorted(map(str, kept)) == sorted(str(r.doc_id) for r in rows.collect())


def test_without_trusted_text_or_rows(spark):
    table = spark.createDataFrame([(1, "some text", "xx"), (2, None, "xx")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [(r.doc_id, r.kept) for r in perplexity.rate(table, labels).orderBy("doc_id").collect()] == [(1, True), (2, False)]
    assert perplexity.rate(table.limit(0), labels).count() == 0 == perplexity.keep_usual(table.limit(0), labels).count()
