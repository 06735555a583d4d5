"""Spelling variants of a corpus's words, found by pivotal grams.

Two words one edit apart keep all but the characters around that edit. So of
two disjoint bigrams of one word, the *pivots*, at least one stands in the
other word too, shifted by a character at most. With all bigrams ordered from
rare to common, it is enough to look for the pivots of each word among the
first three bigrams of the others, its *prefix*: rare bigrams lead to few words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tidemark.llm.frames import saved
from tidemark.llm.words import LOWER_CASE

LETTERS = "[A-Za-zÀ-ÿ]"
GRAM = 2
#: Edits of a character between near words; the method's filters below hold for one.
EDITS = 1
PREFIX = GRAM * EDITS + 1
#: Words of a busy place that one task compares with each other, and how many at a time.
BLOCK_ROWS = 4096
CHUNK_ROWS = 256
#: Pairs from which a cell is compared on its own.
LARGE_CELL = 2048
#: Busy places small enough to be sent to every task.
BROADCAST_PLACES = 1_000_000
CELL = ("place", "pivot_block", "prefix_block")
PADDING = "\0" * 8
#: A bit for each letter; a few share one.
LETTER_BITS = np.array([b and 1 << (b & 63) for b in range(256)], np.uint64)


def word_counts(docs: DataFrame, text: str = "text", min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts.

    Words are runs of Latin letters; A-Z count as lower case. They are counted
    within batches of documents first, so that a common word is a few rows.
    """

    # Where a run is too short, so are its ends: only whole runs match.
    long_runs = re.compile(f"{LETTERS}{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter()
            for content in batch.column(0):
                seen.update(long_runs.findall((content.as_py() or b"").translate(LOWER_CASE).decode()))
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    counted = docs.select(F.col(text).cast("binary").alias("text")).mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def pivots(grams: list[tuple[int, int]], cost: dict[int, int], count: int) -> list[tuple[int, int]]:
    """The ``count`` disjoint bigrams of the lowest total cost.

    ``grams`` are (rank, position), by position. ``best[k]`` is the cheapest
    choice of ``k`` bigrams that end before the current one begins.
    """
    ending = []
    for n, (rank, at) in enumerate(grams):
        before = [(0, [])] + [None] * count
        for choice, (_, earlier) in zip(ending, grams[:n]):
            if earlier + GRAM <= at:
                before = [min(filter(None, pair), default=None) for pair in zip(before, choice)]
        ending.append([before[0]] + [b and (b[0] + cost[rank], b[1] + [(rank, at)]) for b in before[:count]])
    return min(choice[count] for choice in ending if choice[count])[1]


def gram_ranks(words: DataFrame) -> dict[str, tuple[int, int]]:
    """Each bigram's rank from rare to common, and the words that hold it.

    The alphabet has 90 letters, so there are at most 8,100 bigrams.
    """
    grams = words.select(F.explode(F.array_distinct(F.expr(f"transform(sequence(1, length(word) - {GRAM - 1}), at -> substring(word, at, {GRAM}))"))).alias("gram"))
    found = grams.groupBy("gram").agg(F.count("*").alias("n")).collect()
    return {r.gram: (rank, r.n) for rank, r in enumerate(sorted(found, key=lambda r: (r.n, r.gram)))}


def _keyed(words: DataFrame) -> DataFrame:
    """Each word with the places of its pivots and of its prefix.

    An edit lies on one side of a bigram that it leaves whole, so near words
    agree in that bigram and in all characters on the other side of it, hence
    also in its position from that end. A place is a hash of these.
    """
    ranks = words.sparkSession.sparkContext.broadcast(gram_ranks(words))

    def places(word: str, grams: list[tuple[int, int]]) -> list[int]:
        ends = [(xxh3_64_intdigest(f"<{word[: at + GRAM]}"), xxh3_64_intdigest(f">{word[at:]}")) for _, at in grams]
        return [place - (place >> 63 << 64) for both in ends for place in both]

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = {gram: r for gram, (r, _) in ranks.value.items()}
        cost = dict(ranks.value.values())
        listed = pa.list_(pa.int64())
        for batch in batches:
            sought, held = [], []
            for word in batch.column("word").to_pylist():
                prefix = sorted((rank[word[at : at + GRAM]], at) for at in range(len(word) - GRAM + 1))[:PREFIX]
                held.append(places(word, prefix))
                sought.append(places(word, pivots(sorted(prefix, key=lambda gram: gram[1]), cost, EDITS + 1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sought, listed), pa.array(held, listed)], ["word", "n", "sought", "held"])

    return words.select("word", "n").mapInArrow(key, "word string, n bigint, sought array<bigint>, held array<bigint>")


def _signatures(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word its letters that occur an odd number of times, its first eight and its last eight.

    The latter two are packed from the word's end inwards, after which come zeros.
    """
    size = np.array([len(word) for word in words])
    text = np.frombuffer((PADDING + PADDING.join(words) + PADDING).encode("latin-1"), np.uint8)
    start = np.cumsum(size + len(PADDING)) - size
    packed = lambda places: np.bitwise_or.reduce([text[at].astype(np.uint64) << np.uint64(8 * k) for k, at in enumerate(places)])
    first, last = packed([start + k for k in range(8)]), packed([start + size - 1 - k for k in range(8)])
    return np.bitwise_xor.reduceat(LETTER_BITS[text], start), first, last


def _equal_bytes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many of the lowest bytes agree."""
    differing = a ^ b
    return np.bitwise_count((differing & -differing) - np.uint64(1)) // 8


def _possible(letters: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each row from a cell's start to its middle with each one from there to its end, if their letters allow one edit.

    An edit changes how often at most two letters occur. Small cells are taken
    together, large ones block by block.
    """
    large = (middle - start) * (end - middle) > LARGE_CELL
    for low, split, high in zip(start[large], middle[large], end[large]):
        for at in range(low, split, CHUNK_ROWS):
            a, b = np.nonzero(np.bitwise_count(letters[at : min(at + CHUNK_ROWS, split), None] ^ letters[split:high]) <= 2)
            yield a + at, b + split
    start, middle, end = start[~large], middle[~large], end[~large]
    height = middle - start
    rows = np.repeat(middle - np.cumsum(height), height) + np.arange(height.sum())
    width = np.repeat(end - middle, height)
    a = np.repeat(rows, width)
    b = np.repeat(np.repeat(middle, height) - np.cumsum(width) + width, width) + np.arange(width.sum())
    kept = np.bitwise_count(letters[a] ^ letters[b]) <= 2
    yield a[kept], b[kept]


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a pivot's word and a prefix's word in each cell, but for those that their letters rule out.

    Rows come sorted by cell, pivots first.
    """
    rest = None
    for batch in chain(batches, [None]):
        parts = [b for b in (rest, batch) if b]
        if not parts:
            continue
        rows = pa.Table.from_batches(parts).combine_chunks()
        cells = np.stack([rows[name].to_numpy() for name in CELL])
        start = np.flatnonzero(np.r_[True, (cells[:, 1:] != cells[:, :-1]).any(axis=0)])
        whole = rows.num_rows if batch is None else start[-1]
        rest = rows.slice(whole).combine_chunks().to_batches()[0] if whole < rows.num_rows else None
        end = np.r_[start[1:], rows.num_rows]
        middle = start + np.add.reduceat(rows["pivot"].to_numpy().astype(np.int64), start)
        mixed = (middle > start) & (middle < end) & (end <= whole)
        words = rows["word"].to_pylist()
        letters, first, last = _signatures(words)
        size = np.array([len(word) for word in words])
        pairs = []
        for a, b in _possible(letters, start[mixed], middle[mixed], end[mixed]):
            # What two near words share at both ends leaves out one letter at most;
            # where an end agrees in all eight, the words are compared later.
            ahead, behind = _equal_bytes(first[a], first[b]), _equal_bytes(last[a], last[b])
            kept = (ahead == 8) | (behind == 8) | (ahead + behind >= np.maximum(size[a], size[b]) - EDITS)
            pairs.append((a[kept], b[kept]))
        one, other = (rows.select(["word", "n"]).take(pa.array(np.concatenate(side))) for side in zip(*pairs))
        yield from pa.table([*one.columns, *other.columns], ["word", "n", "near", "near_n"]).combine_chunks().to_batches()


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near``, ``near_n``: all pairs of words one edit apart, both ways round.

    A place that very many words share is cut into blocks, dealt by word, and
    each block of pivots meets each block of prefixes in a cell of its own.
    """
    keyed = saved(_keyed(words))
    entries = keyed.select("word", "n", F.explode("sought").alias("place"), F.lit(True).alias("pivot")).union(
        keyed.select("word", "n", F.explode("held").alias("place"), F.lit(False).alias("pivot"))
    )
    blocks = lambda pivot: F.greatest(F.lit(1), F.ceil(F.count_if(F.col("pivot") == pivot) / BLOCK_ROWS)).cast("int")
    busy = saved(entries.groupBy("place").agg(blocks(True).alias("pivots"), blocks(False).alias("prefixes")).where("pivots > 1 or prefixes > 1"))
    if busy.count() <= BROADCAST_PLACES:
        busy = F.broadcast(busy)
    dealt = entries.join(busy, "place", "left").na.fill(1, ["pivots", "prefixes"])
    own = lambda count: F.pmod(F.xxhash64("word"), F.col(count)).cast("int")
    every = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    met = F.when(F.col("pivot"), F.transform(every("prefixes"), lambda k: F.struct(own("pivots").alias("pivot_block"), k.alias("prefix_block"))))
    met = met.otherwise(F.transform(every("pivots"), lambda k: F.struct(k.alias("pivot_block"), own("prefixes").alias("prefix_block"))))
    cells = dealt.select("word", "n", "place", "pivot", F.inline(met)).repartition(*CELL).sortWithinPartitions(*CELL, F.desc("pivot"))
    pairs = cells.mapInArrow(_close, "word string, n bigint, near string, near_n bigint").where(F.levenshtein("word", "near", EDITS) == EDITS)
    ways = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(ways)).distinct()


def spelling_forms(docs: DataFrame, text: str = "text", min_letters: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` for each distinct word of the texts.

    ``form`` is the most common word one edit away, the smallest if several are,
    provided that it is at least ``times`` as common as the word; else null.
    ``root`` is where following the forms ends, the word itself if it has none.
    Null and empty texts hold no words; an empty table has no rows.
    """
    words = saved(word_counts(docs, text, min_letters, min_count))
    nearest = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = F.expr(f"-best.less >= {times} * n")
    forms = saved(
        words.join(nearest, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")
        )
    )
    # Each form is ``times`` as common as the one before it, so few steps remain.
    links = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = saved(links.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return forms.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))
