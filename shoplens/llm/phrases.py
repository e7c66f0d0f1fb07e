"""Phrases whose words occur together more often than they would by chance.

All phrases up to a given number of words are counted with a suffix tree that is
cut off at that depth and built in parts, as in ERA (Mansour et al., 2011):

- *Vertical partitioning.* Suffixes are dealt out by their first word. A word
  with more occurrences than a task should hold, the memory budget, is no
  longer prefix enough: its suffixes are dealt out by two words, and so on up to
  whole suffixes. Prefixes are then packed into groups of about that budget.
- *Subtrees.* Each group is built by itself: its sorted suffixes are the leaves
  of a subtree, and the count of every phrase is the total of the leaves below
  its node.

Tasks that read texts count equal suffixes before they send them, so even a
phrase that fills a third of the corpus reaches its group as a few rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.common import read, store

#: Words in a phrase, and its fewest occurrences.
MAX_WORDS, LEAST = 3, 10
#: A phrase goes if a longer one around it has this share of its occurrences, in percent.
COVERED = 50
#: Phrases reported per language.
TOP = 2000
#: Suffixes that a group should hold at most.
BUDGET = 1 << 22
#: Most groups; above so many times the budget, groups grow instead.
MAX_GROUPS = 1 << 20
#: Words whose suffixes a task counts at once, and bytes of text that it splits at once.
TOGETHER, SLICE = 1 << 22, 1 << 22

#: Marks the end of a piece; no UTF-8 text holds this byte.
_END = b"\xff"
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + _END * 10)

_PACKED = pa.schema([("part", pa.int32()), ("lang", pa.string()), ("words", pa.binary()), ("suffixes", pa.binary()), ("times", pa.binary())])
PACKED = "part int, lang string, words binary, suffixes binary, times binary"
COUNTS = "lang string, phrase string, words int, n bigint"


class _Suffixes:
    """Words of one language, numbered, and after ``counted`` their distinct suffixes of up to ``depth`` words."""

    def __init__(self, depth: int):
        self.depth, self.held, self.codes = depth, 0, []
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.numbers[_END]

    def add(self, texts: list[bytes]) -> None:
        tokens = (_END.join(texts) + _END).translate(_LETTERS).replace(_END, b" \xff ").split()
        self.codes.append(np.fromiter(map(self.numbers.__getitem__, tokens), np.int32, len(tokens)))
        self.held += len(tokens)

    def counted(self) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """The words by number, the sorted distinct suffixes (one column each, 0 after the end of a piece) and their counts."""
        codes = np.concatenate([*self.codes, np.zeros(self.depth, np.int32)])
        rows, inside = [], codes[: -self.depth] > 0
        starts = np.flatnonzero(inside)
        inside = np.ones(len(starts), bool)
        for d in range(self.depth):
            word = codes[starts + d]
            inside &= word > 0
            rows.append(np.where(inside, word, 0))
        return [*self.numbers], *_leaves(np.stack(rows), np.ones(len(starts), np.int64))


def _leaves(suffixes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal columns of ``suffixes`` put together, in order, with the sums of their ``times``."""
    if not suffixes.size:
        return suffixes, times
    bits = int(suffixes.max()).bit_length() or 1
    keys, per_key = [], max(1, 63 // bits)
    for first in range(0, len(suffixes), per_key):
        key = np.zeros(suffixes.shape[1], np.int64)
        for row in suffixes[first : first + per_key]:
            key = key << bits | row
        keys.append(key)
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[0] = True
    for key in keys:
        new[1:] |= np.diff(key[order]) != 0
    first = np.flatnonzero(new)
    return suffixes[:, order[first]], np.add.reduceat(times[order], first)


def _read(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[tuple[str, list[bytes], np.ndarray, np.ndarray]]:
    """Distinct suffixes per language of a task's texts, again and again after ``TOGETHER`` words."""
    languages: dict[str, _Suffixes] = {}
    for batch in batches:
        waiting, size = defaultdict(list), defaultdict(int)
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            waiting[lang].append(text)
            size[lang] += len(text)
            if size[lang] > SLICE:
                languages.setdefault(lang, _Suffixes(depth)).add(waiting.pop(lang))
                size[lang] = 0
                if sum(s.held for s in languages.values()) > TOGETHER:
                    yield from ((name, *s.counted()) for name, s in languages.items())
                    languages = {}
        for lang, texts in waiting.items():
            languages.setdefault(lang, _Suffixes(depth)).add(texts)
    yield from ((name, *s.counted()) for name, s in languages.items())


def _long(prefixes: list[dict], lang: str, words: list[bytes], suffixes: np.ndarray) -> list[np.ndarray]:
    """For each depth from 1 on, which suffixes start with a prefix of so many words that is over the budget."""
    code, out = {word: i for i, word in enumerate(words)}, []
    for depth, held in enumerate(prefixes, 1):
        over = np.zeros(suffixes.shape[1], bool)
        split = (phrase.split(b" ") for name, phrase in held if name == lang)
        known = [[code[w] for w in phrase] for phrase in split if all(w in code for w in phrase)]
        if known:
            rows = np.concatenate([suffixes[:depth].T, np.array(known)])
            _, number = np.unique(rows, axis=0, return_inverse=True)
            over = np.isin(number[: suffixes.shape[1]], number[suffixes.shape[1] :])
        out.append(over)
    return out


def prefix_counts(docs: DataFrame, prefixes: list[dict]) -> DataFrame:
    """Occurrences of all phrases one word longer than ``prefixes`` go that start with a prefix over the budget."""
    depth = len(prefixes) + 1

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, suffixes, times in _read(batches, depth):
            if prefixes:
                over = _long(prefixes, lang, words, suffixes)[-1] & (suffixes[-1] > 0)
                suffixes, times = suffixes[:, over], times[over]
            phrases = [b" ".join([words[w] for w in suffix]) for suffix in suffixes.T.tolist()]
            n = len(phrases)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array(phrases, pa.string()), pa.array([depth] * n, pa.int32()), pa.array(times)],
                ["lang", "phrase", "words", "n"],
            )

    return docs.mapInArrow(of, COUNTS).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def _dealt(docs: DataFrame, prefixes: list[dict], groups: int, depth: int) -> DataFrame:
    """Counted suffixes by group; a row holds those of one task and language, its words and their numbers in each suffix."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, suffixes, times in _read(batches, depth):
            hashes = np.fromiter((crc32(word) for word in words), np.uint64, len(words))
            mixed = np.full(suffixes.shape[1], crc32(lang.encode()), np.uint64)
            deeper = np.ones(suffixes.shape[1], bool)
            for row, over in zip(suffixes, [*_long(prefixes, lang, words, suffixes), deeper]):
                mixed = np.where(deeper, (mixed ^ hashes[row]) * np.uint64(0x9E3779B97F4A7C15), mixed)
                deeper = deeper & over
            part = (mixed >> np.uint64(20)).astype(np.int64) % groups
            order = np.argsort(part, kind="stable")
            for at in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                used, local = np.unique(suffixes[:, at], return_inverse=True)
                names = b" ".join([words[w] for w in used.tolist()])
                row = [[int(part[at[0]])], [lang], [names], [local.astype(np.int32).tobytes()], [times[at].tobytes()]] if len(at) else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(row, _PACKED)], schema=_PACKED)

    return docs.mapInArrow(of, PACKED)


def _subtree(packed: pa.Table, prefixes: list[dict], depth: int, least: int) -> pa.Table:
    """Counts of the phrases of two words or more in one group: totals of the leaves below each node of its subtree.

    Prefixes over the budget are left out: their leaves are in several groups, and their counts are known.
    """
    lang = packed["lang"][0].as_py()
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    numbers[_END]
    suffixes, times = [], []
    for names, local, n in zip(*(packed[c].to_pylist() for c in ("words", "suffixes", "times"))):
        code = np.array([numbers[word] for word in names.split(b" ")], np.int64)
        suffixes.append(code[np.frombuffer(local, np.int32).reshape(depth, -1)])
        times.append(np.frombuffer(n, np.int64))
    leaves, times = _leaves(np.concatenate(suffixes, axis=1), np.concatenate(times))
    words, phrases, sizes, totals = [*numbers], [], [], []
    new = np.zeros(len(times), bool)
    new[0] = True
    for d, row in enumerate(leaves, 1):
        new[1:] |= np.diff(row) != 0
        first = np.flatnonzero(new)
        total = np.add.reduceat(times, first)
        node = (row[first] > 0) & (total >= least) & (d > 1)
        known = prefixes[d - 1] if d <= len(prefixes) else {}
        for leaf, n in zip(leaves[:d, first[node]].T.tolist(), total[node].tolist()):
            phrase = b" ".join([words[w] for w in leaf])
            if (lang, phrase) not in known:
                phrases.append(phrase)
                sizes.append(d)
                totals.append(n)
    return pa.table({
        "lang": pa.array([lang] * len(phrases), pa.string()), "phrase": pa.array(phrases, pa.string()),
        "words": pa.array(sizes, pa.int32()), "n": pa.array(totals, pa.int64()),
    })


def phrase_counts(docs: DataFrame, max_words: int = MAX_WORDS, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Two tables ``lang, phrase, words, n``: all single words, and all phrases of 2 to ``max_words`` words that occur ``least`` times.

    ``docs`` has the columns ``lang`` and ``text``, without nulls.
    """
    spark = docs.sparkSession
    single = store(prefix_counts(docs, []), "phrases-words")
    total = single.agg(F.sum("n")).first()[0] or 0
    budget = max(BUDGET, total // MAX_GROUPS)
    # Prefixes over the budget: at most MAX_GROUPS of each length, as their occurrences do not overlap.
    over = lambda counts: {(r.lang, r.phrase.encode()): r.n for r in counts.filter(F.col("n") > budget).toLocalIterator()}
    prefixes = [over(single)]
    while prefixes[-1] and len(prefixes) < max_words - 1:
        prefixes.append(over(prefix_counts(docs, prefixes)))
    groups = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * total // budget)
    dealt = _dealt(docs, prefixes, groups, max_words).groupBy("part", "lang")
    counted = dealt.applyInArrow(lambda packed: _subtree(packed, prefixes, max_words, least), COUNTS)
    known = [(lang, phrase.decode(), size, n) for size, held in enumerate(prefixes, 1) if size > 1 for (lang, phrase), n in held.items() if n >= least]
    return single, store(counted.union(spark.createDataFrame(known, COUNTS)), "phrases")


def collocations(
    docs: DataFrame, max_words: int = MAX_WORDS, least: int = LEAST, covered: int = COVERED, top: int = TOP,
    lang_col: str = "lang", text_col: str = "text",
) -> DataFrame:
    """The ``top`` phrases per language whose words attract each other most: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lowered (A to Z), cut at punctuation and line ends, and split at
    spaces and tabs. A phrase of 2 to ``max_words`` words with ``a >= least``
    occurrences is cut in two where that gives the lowest score
    ``floor(1000000 * a * a / (l * r))`` (the earliest such place), ``l`` and
    ``r`` being the occurrences of its parts. It goes if a longer such phrase
    around it has at least ``covered`` percent of its occurrences. ``n`` is the
    number of words in the language. Equal scores are ordered by ``a``, largest
    first, then by phrase. A null language counts as 'und', a null text as empty.
    """
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    single, longer = phrase_counts(rows, max_words, least)
    counts = single.filter(F.col("n") >= least).union(longer)
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    cuts = longer.select("*", cut.alias("k")).select(
        "*",
        F.expr("substring_index(phrase, ' ', k)").alias("left_part"),
        F.expr("substring_index(phrase, ' ', k - words)").alias("right_part"),
    )
    scored = cuts.join(part("left_part", "l"), ["lang", "left_part"]).join(part("right_part", "r"), ["lang", "right_part"])
    whole = lambda name: f"CAST({name} AS DECIMAL(38, 0))"
    score = F.expr(f"1000000 * {whole('n')} * {whole('n')} div ({whole('l')} * {whole('r')})")
    lowest = scored.groupBy("lang", "phrase", F.col("n").alias("a")).agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, words - 1), w -> transform(sequence(1, words - w + 1), i -> array_join(slice(split(phrase, ' '), i, w), ' '))))")
    around = longer.filter("words > 2").select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    kept = lowest.join(around, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("around") < covered * F.col("a"), F.lit(True)))

    totals = single.groupBy("lang").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of every language in all documents."""
    return collocations(read(spark, folder, "documents"))
