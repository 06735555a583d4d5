"""Benchmark decontamination: find benchmark passages in training documents.

A Wu-Manber multi-pattern search over words. The patterns are all windows of
``window`` consecutive words of the benchmark items. Pairs of words are the
search's blocks: a shift table says how far the search may skip after a pair,
pairs that end a pattern select a bucket of patterns by their first pair, and a
direct comparison confirms each occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import free_name, saved
from tidemark.llm.words import plain_words

#: Benchmark text that one search holds in memory. A larger benchmark is
#: searched in several passes over the documents.
BLOCK_BYTES = 8 << 20

FOUND = "struct<n_words:bigint,n_hit:bigint,hits:array<int>,items:array<string>>"


class Patterns:
    """The windows of one length, with their shift and suffix tables."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.block = min(2, length)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], list[tuple[list[bytes], int, str | None]]]] = defaultdict(dict)

    def add(self, words: list[bytes], start: int, item: str | None) -> None:
        block, length = self.block, self.length
        for end in range(block, length + 1):
            key = tuple(words[start + end - block : start + end])
            self.shift[key] = min(self.shift.get(key, length), length - end)
        self.buckets[key].setdefault(tuple(words[start : start + block]), []).append((words, start, item))

    def occurrences(self, words: list[bytes]) -> list[tuple[int, list[str | None]]]:
        """Start of each window found in ``words``, with the items that have it."""
        found = []
        length, block, shift = self.length, self.block, self.shift
        furthest, end, last = length - block + 1, length, len(words)
        while end <= last:
            key = tuple(words[end - block : end])
            skip = shift.get(key, furthest)
            if skip:
                end += skip
                continue
            start = end - length
            candidates = self.buckets[key].get(tuple(words[start : start + block]))
            if candidates:
                here = words[start:end]
                items = [item for other, at, item in candidates if other[at : at + length] == here]
                if items:
                    found.append((start, items))
            end += 1
        return found


def search_tables(items: list[tuple[str | None, bytes | None]], window: int) -> list[Patterns]:
    """One table for each window length; an item of fewer words is one window."""
    tables: dict[int, Patterns] = {}
    for item, text in items:
        words = plain_words(text)
        length = min(window, len(words))
        if length:
            patterns = tables.setdefault(length, Patterns(length))
            for start in range(len(words) - length + 1):
                patterns.add(words, start, item)
    return list(tables.values())


@lru_cache(maxsize=1)
def _tables(benchmark: Broadcast, window: int) -> list[Patterns]:
    return search_tables(benchmark.value, window)


def search(text: bytes | None, tables: list[Patterns], hits: list[int], items: list[str]) -> dict:
    """Words of ``text`` inside any window, added to what earlier passes found."""
    words = plain_words(text)
    found = [(start, start + t.length, ids) for t in tables for start, ids in t.occurrences(words)]
    spans = sorted([(a, b) for a, b, _ in found] + list(zip(hits[::2], hits[1::2])))
    merged: list[int] = []
    for start, end in spans:
        if merged and start <= merged[-1]:
            merged[-1] = max(merged[-1], end)
        else:
            merged += [start, end]
    return {
        "n_words": len(words),
        "n_hit": sum(merged[1::2]) - sum(merged[::2]),
        "hits": merged,
        "items": sorted({i for _, _, ids in found for i in ids if i is not None}.union(items)),
    }


def _finder(held: Broadcast, window: int) -> Callable[..., Column]:
    @F.arrow_udf(FOUND)
    def find(texts: pa.Array, before: pa.Array) -> pa.Array:
        tables = _tables(held, window)
        found = []
        for text, old in zip(texts, before):
            earlier = old.as_py() or {"hits": [], "items": []}
            found.append(search(text.as_py(), tables, earlier["hits"], earlier["items"]))
        return pa.array(found, before.type)

    return find.asNondeterministic()


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    into: str,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with a column ``into`` that tells which benchmark passages each holds.

    ``into`` has ``n_words``, ``n_hit`` (words inside a passage), ``hits``
    (start and end word of each stretch, flattened) and ``items`` (ids, sorted).
    Null or empty texts have no words and no hits. Benchmark rows without text
    are ignored; those without an id count as hits but are not listed. Repeated
    rows on either side change nothing else.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("binary").alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-total // block_bytes) or 1
    earlier = F.lit(None).cast(FOUND)
    for k in range(passes):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k) if passes > 1 else items
        held = spark.sparkContext.broadcast([tuple(row) for row in block.collect()])
        docs = docs.withColumn(into, _finder(held, window)(F.col(text).cast("binary"), earlier))
        if k + 1 < passes:
            docs = saved(docs)
        earlier = F.col(into)
    return docs


def contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """One row for each document: how much of it is benchmark text, and of which items."""
    found = free_name("found", docs)
    marked = mark_contamination(docs, benchmark, found, **options)
    return marked.select(
        F.col(doc_id),
        F.col(f"{found}.n_words"),
        F.col(f"{found}.n_hit"),
        F.col(f"{found}.items"),
        F.col(f"{found}.hits"),
    )


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns."""
    found = free_name("found", docs)
    return mark_contamination(docs, benchmark, found, **options).where(F.col(f"{found}.n_hit") == 0).drop(found)
