"""Collocations against plain counting on small made-up texts."""

import random
import re
from collections import Counter

import pytest

from shoplens.llm import phrases


def _brute(rows, max_words=3, least=10, covered=50, top=2000):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    out = {}
    held = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = lambda p, q: any(q[i : i + len(p) - 1] == p[1:] for i in range(1, len(q) - len(p) + 2))
    for (lang, *words), a in held.items():
        if any(q[0] == lang and len(q) > len(words) + 1 and inside((lang, *words), q) and 100 * b >= covered * a for q, b in held.items()):
            continue
        cuts = [(1000000 * a * a // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, *words[:k]], counts[lang, *words[k:]]))
    return [
        (lang, rank, p.decode(), -a, l, r, totals[lang], -s)
        for lang, found in sorted(out.items())
        for rank, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)
    ]


@pytest.fixture()
def rows():
    random.seed(7)
    word = lambda: random.choice(["The", "old", "mill", "É", "漢字", "a\x00b", "x y", "Red", "hat", "on"])
    text = lambda: "".join(random.choice(["red hat on", word(), word()]) + random.choice([" ", "  ", "\t", " ", ". ", "\n", "\x0b"]) for _ in range(random.randint(0, 60)))
    made = [(random.choice(["en", "en", "fr", None]), text()) for _ in range(90)]
    return made + [("en", None), ("de", ""), ("de", "one two"), (None, "Red " * 500), ("en", " . ! \n")]


@pytest.mark.parametrize("budget, max_words", [(phrases.BUDGET, 3), (60, 3), (60, 4)])
def test_collocations_equal_plain_counting(spark, rows, monkeypatch, budget, max_words):
    monkeypatch.setattr(phrases, "BUDGET", budget)
    monkeypatch.setattr(phrases, "SLICE", 300)
    monkeypatch.setattr(phrases, "TOGETHER", 500)
    table = spark.createDataFrame([(*r, 1, "w") for r in rows], "lang string, text string, n int, words string").repartition(3)
    found = sorted(tuple(r) for r in phrases.collocations(table, max_words, top=40).collect())
    assert found == _brute(rows, max_words, top=40)


def test_no_rows_and_nothing_frequent(spark):
    table = spark.createDataFrame([("en", "one two three")], "lang string, text string")
    assert phrases.collocations(table).collect() == phrases.collocations(table.limit(0)).collect() == []
