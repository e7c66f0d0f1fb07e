"""Periodic runs against their definition on small made-up texts."""

import random

from shoplens.llm import periodic


def _runs(words):
    """Every run by trying all periods at all starts, smallest periods first."""
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        at = 0
        while at + q < n:
            end = at
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end - at + q
            part = words[at : at + length]
            shorter = any(all(part[i] == part[i + p] for i in range(length - p)) for p in range(1, q))
            if length >= max(6, 4 * q) and not shorter:
                found.append((at, length, q))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _collapse(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_equal_their_definition(docs):
    random.seed(5)
    texts = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "x " * 5000, "la la la la land", "a b " * 4 + "a", "ab a b a b a b ab"]
    for _ in range(150):
        unit = random.choices("abc", k=random.randint(1, 9))
        texts.append(" ".join(random.choices("ab", k=random.randint(0, 9)) + unit * random.randint(2, 7) + random.choices("abc", k=random.randint(0, 30))))
    texts += [" ".join(random.choices("ab", k=300)) for _ in range(15)] + [texts[-1]] * 3
    rows = sorted(periodic.without_repeats(docs(texts).repartition(3)).collect())
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        words = (text or "").split()
        want = _runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(r) for r in row.runs] == want, text
        assert row.collapsed == _collapse(words, want)


def test_runs_of_empty_tables_long_periods_and_small_groups_of_texts(spark, docs, monkeypatch):
    monkeypatch.setattr(periodic, "TOGETHER", 100)
    assert periodic.without_repeats(docs([])).collect() == []
    unit = [f"w{i}" for i in range(700)]
    texts = [" ".join(["start", *unit * 4, *unit[:100], "end"]), "b c d " * 9, "é é " * 6]
    rows = sorted(periodic.without_repeats(docs(texts)).collect())
    assert [[tuple(x) for x in r.runs] for r in rows] == [[(1, 2900, 700)], [(0, 18, 2)], [(0, 6, 1)]]
    assert rows[0].collapsed == " ".join(["start", *unit, "end"]) and rows[1].collapsed == "b c d"
    same = spark.createDataFrame([(None, "a " * 6), (None, "b"), (1, "a " * 6), (1, "a " * 6)], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, len(r.runs)) for r in periodic.without_repeats(same).collect()) == [(0, 0), (0, 1), (1, 1), (1, 1)]
