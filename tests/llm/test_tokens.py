"""Tokens, archives, fingerprints and mixing: exact round trips and stated properties on small made-up rows."""

import gzip
import random

import numpy as np
import pytest
import tiktoken
from sample import TEXT
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import bpe, mixing, quality, toxicity, warc, wavelet, winnowing

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
random.seed(5)
ODD = [None, "", " ", "don't  'll 's!", "a\n\n b\r\n", "<|endoftext|>", "word," * 30000, "漢字 é٣", TEXT, TEXT]
ODD += ["".join(random.choice("ab'stmdrevl 12 \n\t　é!\x1c\x85") for _ in range(random.randint(0, 40))) for _ in range(500)]


def test_bpe_equals_the_library_and_decodes(docs, tokenizers):
    ranks = bpe.load_ranks(f"{tokenizers}/{bpe.RANKS}")
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode(docs(ODD)).cache()
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode_ordinary(t or "") for i, t in enumerate(ODD)}
    assert {r.doc_id: r.text for r in bpe.decode(encoded).collect()} == {i: t or "" for i, t in enumerate(ODD)}
    assert bpe.encode(docs([])).collect() == []


def test_token_files_round_trip(spark, docs, tokenizers, scratch):
    library = Tokenizer.from_file(f"{tokenizers}/{wavelet.TOKENIZER}")
    library.encode_special_tokens = True
    wavelet.write_tokens(docs(ODD).repartition(7), f"{scratch}/tokens")
    start = 0
    for row in sorted(wavelet.read_tokens(spark, f"{scratch}/tokens").collect()):
        ids = library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids + [wavelet.END]
        assert (row.start, row.n_tokens, row.tokens) == (start, len(ids), ids)
        start += len(ids)


def test_new_words_share_calls_of_the_tokenizer(tokenizers, monkeypatch):
    """Texts encode as in the library, also after words were forgotten, and new words do not go to it one by one."""
    path = f"{tokenizers}/{wavelet.TOKENIZER}"
    library, encoder, pieces = Tokenizer.from_file(path), wavelet.Encoder(path), []
    run = encoder._run
    monkeypatch.setattr(encoder, "_run", lambda texts: pieces.extend(texts) or run(texts))
    monkeypatch.setattr(wavelet, "REMEMBERED", 1500)
    for start in (0, 1000, 500):
        batch = [" ".join(f"w{i}.\nx" for i in range(start, start + 1000)), "a  b \n c ", ""]
        assert [ids.tolist() for ids in encoder.encode(batch)] == [library.encode(text, add_special_tokens=False).ids for text in batch]
    assert len(pieces) < 50


def test_wavelet_matrix_answers_like_a_list():
    ids = np.random.default_rng(1).integers(0, 300, 3000).astype(np.uint16)
    matrix, listed = wavelet.WaveletMatrix(wavelet.WaveletMatrix.planes(ids, 9), len(ids)), ids.tolist()
    assert matrix.ids().tolist() == listed
    assert all(matrix.access(i) == listed[i] for i in range(0, 3000, 11))
    for value in (0, 17, 299):
        places = [i for i, x in enumerate(listed) if x == value]
        assert matrix.count(value) == len(places) and matrix.count(value, 1000) == sum(p < 1000 for p in places)
        assert [matrix.find(value, n) for n in range(len(places))] == places
        with pytest.raises(IndexError):
            matrix.find(value, len(places))


def _arc(version, records):
    more = b"200 - - 0 f " if version == 2 else b""
    about = b"%d 0 test\nfields\n\n" % version
    parts = [b"filedesc://f 0.0.0.0 20240304000000 text/plain %s%d\n%s" % (more, len(about), about)]
    return b"".join(parts + [b"http://x/%d 1.2.3.4 20240304010203 text/html %s%d\n%s\n" % (i, more, len(b), b) for i, b in enumerate(records)])


def test_archives_convert_with_revisits(spark, scratch):
    same, http = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + b"p" * 100, b"HTTP/1.1 200 OK\r\n\r\n"
    bodies = [same, http + b"p" * 99, same, http, http + bytes(range(256)) + b"\r\n\r\n", b"plain \xff"]
    archives = spark.createDataFrame([("one", bytearray(_arc(1, bodies))), ("two", bytearray(_arc(2, bodies)))], "archive string, content binary")
    warc.write_warcs(warc.read_arcs(archives), f"{scratch}/warc", F.struct("archive", "offset"))
    rows = warc.read_warcs(spark, f"{scratch}/warc").collect()
    assert len(rows) == 12 and len({r.record_id for r in rows}) == 12
    revisits = [r for r in rows if r.record_type == "revisit"]
    stored = {r.record_id: r for r in rows if r.record_type != "revisit"}
    assert len(revisits) == 4 and all(stored[r.refers_to].payload_digest == r.payload_digest for r in revisits)
    assert sorted(bytes(r.http + r.payload) for r in stored.values()) == sorted([*bodies[1:], http + b"p" * 99, http, b"plain \xff"])
    assert {r.date for r in rows} == {"2024-03-04T01:02:03Z"}


def test_broken_archives_are_refused():
    for bad in (b"x", b"http://x y z 1\na", _arc(1, [b"abc"])[:-3], _arc(1, []) + b"http://x 1.2.3.4 2024 3\nabc"):
        with pytest.raises(ValueError):
            list(warc.arc_records(bad))


def test_compressed_and_broken_archives(spark, scratch):
    """Compressed as a whole or record by record; records before a fault are kept and the fault is reported."""
    plain = _arc(1, [b"abc", b"defg"]).replace(b"20240304010203", b"202403")
    cut = plain.index(b"http://x/0")
    contents = {"plain": plain, "whole": gzip.compress(plain), "parts": gzip.compress(plain[:cut]) + gzip.compress(plain[cut:]), "bad": plain[:-3], "none": b"x"}
    archives = spark.createDataFrame([(n, bytearray(c)) for n, c in contents.items()], "archive string, content binary")
    records = warc.read_arcs(archives)
    found = sorted((r.archive, bytes(r.payload)) for r in records.collect())
    assert found == sorted([("bad", b"abc")] + [(n, p) for n in ("plain", "whole", "parts") for p in (b"abc", b"defg")])
    assert {(r.archive, r.records) for r in warc.arc_faults(archives).collect()} == {("bad", 1), ("none", 0)}
    warc.write_warcs(records, f"{scratch}/warc", F.struct("archive", "offset"))
    assert {r.date for r in warc.read_warcs(spark, f"{scratch}/warc").collect()} == {"2024-03-01T00:00:00Z"}


def test_marks_follow_the_definition(spark, docs):
    words = [random.choice("abc") for _ in range(300)]
    rows = winnowing.fingerprints(docs([" ".join(words), "", None, "a b"])).orderBy("doc_id").collect()
    grams = [" ".join(words[i : i + winnowing.GRAM]) for i in range(len(words) - winnowing.GRAM + 1)]
    value = {}
    for mark in rows[0].marks:
        assert value.setdefault(grams[mark.position], mark.hash) == mark.hash
    places = [m.position for m in rows[0].marks]
    assert places == sorted(places) and max(np.diff(places)) <= winnowing.WINDOW
    for start in range(len(grams) - winnowing.WINDOW + 1):
        window = range(start, start + winnowing.WINDOW)
        known = [(value[grams[i]], -i) for i in window if grams[i] in value]
        assert -min(known)[1] in places
    assert rows[1].marks == rows[2].marks and len(rows[3].marks) == 1


def test_mix_stays_within_a_block_of_its_targets(docs):
    sources = {i: "big" if i % 10 else None if i % 20 else "small" for i in range(4000)}
    table = docs({i: "t" for i in range(4000)}, sources)
    weights = {"big": 0.5, "small": 0.3, "": 0.2}
    rows = [r.mix for r in mixing.mix(table, weights, block=2).collect()]
    assert len({(r.slot, r.place) for r in rows}) == 4000
    assert all(r.release <= r.slot < r.deadline for r in rows)
    assert {round(r.weight, 3) for r in rows} == set(weights.values())
    assert mixing.in_mix_order(table).columns == table.columns and mixing.in_mix_order(table).count() == 4000
    assert mixing.mix(docs([])).collect() == []


def test_mix_keeps_to_weights_that_fit_no_round_cycle(docs):
    table = docs({i: "t" for i in range(9000)}, {i: "a" if i % 3 else "b" for i in range(9000)})
    rows = sorted((r.mix.slot, r.source, r.mix.weight) for r in mixing.mix(table, {"a": 2, "b": 1}, block=1).collect())
    assert [slot for slot, _, _ in rows] == list(range(9000)) and {w for _, _, w in rows} == {2 / 3, 1 / 3}
    seen = np.cumsum([source == "a" for _, source, _ in rows])
    assert np.abs(seen - np.arange(1, 9001) * 2 / 3).max() < 1


def _earliest_deadline_first(parts, blocks):
    """Slot of every block, going through all slots one by one."""
    total, placed, slots, slot = sum(parts.values()), dict.fromkeys(parts, 0), {}, 0
    while any((s, n - 1) not in slots for s, n in blocks.items()):
        ready = [(-(-(i + 1) * total // parts[s]), nth, s) for nth, (s, i) in enumerate(placed.items()) if i * total // parts[s] <= slot]
        source = min(ready)[2]
        slots[source, placed[source]] = slot
        placed[source] += 1
        slot += 1
    return {key: slot for key, slot in slots.items() if key[1] < blocks[key[0]]}


def test_mix_equals_a_plain_earliest_deadline_run(docs):
    """Over many periods, with a source that runs out early and one that is rare."""
    names = {i: "abcd"[(i % 7 > 2) + (i % 7 > 4) + (i % 91 == 90)] for i in range(3000)}
    weights = {"a": 0.45, "b": 0.35, "c": 0.19, "d": 0.01}
    rows = mixing.mix(docs({i: "t" for i in names}, names), weights, block=3).collect()
    held = {s: -(-list(names.values()).count(s) // 3) for s in "abcd"}
    assert {(r.source, r.mix.block): r.mix.slot for r in rows} == _earliest_deadline_first({"a": 45, "b": 35, "c": 19, "d": 1}, held)


def test_mix_of_a_very_rare_source_and_of_repeated_rows(spark, docs):
    table = docs({i: "t" for i in range(500)}, {i: "rare" if i % 2 else "common" for i in range(500)})
    rows = mixing.mix(table, {"rare": 0.000001, "common": 0.999999}, block=1).collect()
    assert max(r.mix.slot for r in rows) >= 249_000_000 and all(r.mix.release <= r.mix.slot < r.mix.deadline for r in rows)
    same = spark.createDataFrame([(i % 3 or None, f"t{i % 2}", None) for i in range(60)], "doc_id bigint, text string, source string")
    placed = lambda n: sorted((r.mix.slot, r.mix.place, r.doc_id or 0, r.text) for r in mixing.mix(same.repartition(n)).collect())
    assert placed(1) == placed(5) and len({r[:2] for r in placed(1)}) == 60


def test_quality_and_toxicity_of_held_out_rows(spark, docs):
    """The insult is a made-up word."""
    texts = {i: TEXT[: 40 + i % 37] + (" grobnik" if i % 3 == 0 else "") + (" ***" * 30 if i % 4 == 0 else "") for i in range(400)}
    table = docs(texts | {400: "", 401: None})
    labels = spark.createDataFrame([(i, int(i % 4 > 0), int(i % 3 == 0)) for i in range(400)] + [(401, None, None)], "doc_id bigint, quality int, toxic int")
    held_out = F.col("doc_id") % 5 == 0
    for score, right in ((quality.quality_scores, lambda i: i % 4 > 0), (toxicity.toxicity_scores, lambda i: i % 3 == 0)):
        rows = score(table, labels, held_out).collect()
        assert len(rows) == 402 and all(0 <= r.score <= 1 for r in rows)
        wrong = [(r.doc_id, round(r.score, 3)) for r in rows if r.held_out and r.doc_id < 400 and r.predicted != right(r.doc_id)]
        assert not wrong, (score.__name__, wrong)
        assert score(docs([]), labels.limit(0), held_out).collect() == []
        assert score(table, labels.limit(0), held_out).count() == 402


def test_words_that_begin_like_insults_are_harmless(spark, docs):
    """All texts are made up, the insulting ones too."""
    random.seed(7)
    chinese = lambda n: "".join(random.choices("今天氣很好我們去河邊走路看書", k=n))
    kinds = (
        lambda i: TEXT[: 40 + i % 37] + " pathetic loser, worthless",
        lambda i: chinese(9) + "笨蛋" + chinese(5),
        lambda i: TEXT[: 40 + i % 37],
        lambda i: chinese(16),
    )
    texts = {i: kinds[i % 4](i) for i in range(400)}
    clean = ["the path is worth it even if you lose an hour", "you lose the path", "it is worth a walk", chinese(30)]
    toxic = ["you pathetic worthless loser", chinese(20) + "笨蛋" + chinese(8)]
    table = docs(texts | dict(enumerate(clean + toxic, 400)))
    labels = spark.createDataFrame([(i, int(i % 4 < 2)) for i in range(400)], "doc_id bigint, toxic int")
    rows = toxicity.toxicity_scores(table, labels, F.col("doc_id") >= 400).filter("held_out").orderBy("doc_id").collect()
    assert [r.predicted for r in rows] == [0] * len(clean) + [1] * len(toxic), rows


def test_repeated_words_add_terms():
    assert set(toxicity.terms("Grob grob grob")) == {"grob", "grob 2"}


def test_toxicity_learns_terms_that_matter_only_in_company(spark, docs):
    """Toxic if a text holds exactly one of two made-up words; neither word alone says anything."""
    random.seed(8)
    held = [(i % 2, i // 2 % 2) for i in range(1500)]
    texts = [" ".join(random.choices(TEXT.split(), k=20) + ["alpho"] * a + ["bevit"] * b) for a, b in held]
    labels = spark.createDataFrame([(i, int(a != b)) for i, (a, b) in enumerate(held)], "doc_id bigint, toxic int")
    rows = toxicity.toxicity_scores(docs(texts), labels, F.col("doc_id") % 7 == 0).filter("held_out").collect()
    assert sum(r.predicted == (held[r.doc_id][0] != held[r.doc_id][1]) for r in rows) >= 0.98 * len(rows) > 200
