"""Copies, near copies and repeated passages against brute force on small made-up texts."""

import hashlib
import itertools
import random

from sample import TEXT

from shoplens.llm import exact_dedup, simhash, substrings
from shoplens.operators.components import connected_components

ODD = ["", None, " ", "one", TEXT, TEXT, TEXT + "x", TEXT.upper(), "漢字", TEXT * 300, "one", ""]


def test_copies_keep_one_id_per_text(docs):
    for keep, best in (("smallest", min), ("largest", max)):
        rows = exact_dedup.exact_duplicates(docs(ODD * 5), keep=keep).collect()
        groups = {}
        for i, text in enumerate(ODD * 5):
            groups.setdefault(text or "", []).append(i)
        want = {(i, best(g), len(g), i == best(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
        assert len(rows) == len(ODD * 5) and {tuple(r) for r in rows} == want


def test_copies_of_empty_table_and_own_columns(docs):
    assert exact_dedup.exact_duplicates(docs([])).collect() == []
    table = docs(ODD)
    left = exact_dedup.without_copies(table)
    assert left.columns == table.columns and left.count() == len({t or "" for t in ODD})


def test_copies_spread_over_many_partitions(spark, docs):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = exact_dedup.exact_duplicates(docs([TEXT] * 400 + ["b"]), keep="largest").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert {(r.keep_id, r.group_size) for r in rows} == {(399, 400), (400, 1)}
    assert [r.doc_id for r in rows if r.kept and r.group_size > 1] == [399]


def test_close_fingerprints_are_all_found(spark):
    random.seed(3)
    marks = {random.getrandbits(64) for _ in range(60)}
    marks |= {m ^ sum(1 << b for b in random.sample(range(64), k)) for m in list(marks) for k in (1, 2, 3, 4)}
    signed = [m - (1 << 64) if m >> 63 else m for m in marks]
    want = {frozenset(p) for p in itertools.combinations(signed, 2) if ((p[0] ^ p[1]) & (1 << 64) - 1).bit_count() <= 3}
    found = simhash.close_pairs(spark.createDataFrame([(m,) for m in signed], "fingerprint bigint")).collect()
    assert len(found) == len(want) and {frozenset(p) for p in found} == want


def test_near_copies_share_the_smallest_id(docs):
    words = [f"w{i}" for i in range(3000)]
    edited = [*words[:1500], "other", *words[1501:]]
    rows = simhash.near_duplicates(docs(["", " ".join(words), " ".join(edited), None, "alone here now"])).collect()
    assert {r.doc_id: r.component_id for r in rows} == {0: 0, 1: 1, 2: 1, 3: 0, 4: 4}
    assert {r.fingerprint for r in rows if r.doc_id in (0, 3)} == {"0" * 16}
    assert simhash.near_duplicates(docs([])).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(9, 9)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {7: 7} | {i: 7 for i in range(200, 260)}


def _passages(texts):
    seen, want = set(), []
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - substrings.LENGTH + 1):
            window = data[at : at + substrings.LENGTH]
            if window in seen:
                gone[at : at + substrings.LENGTH] = b"\1" * substrings.LENGTH
            seen.add(window)
        spans = sum(1 for j, g in enumerate(gone) if g and not (j and gone[j - 1]))
        want.append((i, len(data), sum(gone), spans, bytes(c for c, g in zip(data, gone) if not g)))
    return want


def test_repeated_passages_equal_brute_force(docs):
    random.seed(4)
    noise = lambda n: "".join(random.choice("abcdé ") for _ in range(n))
    shared = [noise(n) for n in (99, 100, 130, 400)]
    texts = [None, "", "z" * 350, *(noise(random.randint(0, 200)) + random.choice(shared) + noise(60) for _ in range(60)), shared[3]]
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in substrings.without_repeats(docs(texts).repartition(5)).collect())
    assert got == _passages(texts)
    assert substrings.without_repeats(docs([])).collect() == []


def test_long_texts_are_cut_into_overlapping_parts(docs, monkeypatch):
    monkeypatch.setattr(substrings, "PIECE", 150)
    texts = [TEXT * 3 + str(list(range(300))), str(list(range(250))) + TEXT]
    cut = [tuple(r) for r in sorted(substrings.without_repeats(docs(texts)).collect())]
    assert [(*r[:4], bytes(r[4])) for r in cut] == _passages(texts)
