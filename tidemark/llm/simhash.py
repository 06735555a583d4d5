"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits agree in some of a few bit segments, so
those are compared only within groups that share such segments. Each group is
searched with a hierarchical index: its fingerprints are sorted by Gray rank,
runs of neighbours share a node that keeps the bits they have in common, and a
search adds up the differences on its way down and drops whole nodes as soon
as they exceed the limit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components, groups, spanning_links
from tidemark.llm.frames import free_name, saved
from tidemark.llm.words import shingle_hashes, spaced_words

#: Shingles whose bits are counted at once.
CHUNK = 1 << 16
FANOUT = 8
#: Comparisons that one step of a search holds in memory.
FRONTIER = 1 << 20


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The bits set in over half the hashes of the text's word shingles."""
    hashes = shingle_hashes(spaced_words(text), shingle)
    if not len(hashes):
        return 0
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), CHUNK):
        octets = hashes[at : at + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: str, shingle: int) -> Column:
    """Signed 64-bit fingerprint of a text column; 0 for a text without words."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), dtype=np.uint64, count=len(texts))
        return pa.array(found.view(np.int64))

    return fingerprints(F.col(text).cast("binary"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit value in the reflected Gray code."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Sets of fingerprints, sorted by Gray rank, below nodes of shared bits."""

    def __init__(self, codes: np.ndarray, sets: np.ndarray) -> None:
        """``sets`` gives the number of the set that each code belongs to."""
        self.order = np.lexsort((gray_rank(codes), sets))
        self.codes, self.sets = codes[self.order], sets[self.order]
        #: From the leaves up: owner set, common bits, their mask, first child and its end.
        everything = np.full(len(codes), ~np.uint64(0))
        leaves = np.arange(len(codes))
        self.levels = [(self.sets, self.codes, everything, leaves, leaves)]
        while len(self.levels[-1][0]) > len(np.unique(self.sets)):
            self.levels.append(self._above(*self.levels[-1][:3]))
        for k in range(len(self.levels) - 1):
            owner, bits, mask, first, end = self.levels[k]
            upper = self.levels[k + 1]
            parent = np.repeat(np.arange(len(upper[0])), upper[4] - upper[3])
            self.levels[k] = (owner, bits, mask & ~upper[2][parent], first, end)

    @staticmethod
    def _above(owner: np.ndarray, bits: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, ...]:
        new_set = np.r_[True, owner[1:] != owner[:-1]]
        set_start = np.maximum.accumulate(np.where(new_set, np.arange(len(owner)), 0))
        first = np.flatnonzero((np.arange(len(owner)) - set_start) % FANOUT == 0)
        common = np.bitwise_and.reduceat(mask, first)
        ones, any_one = np.bitwise_and.reduceat(bits, first), np.bitwise_or.reduceat(bits, first)
        return owner[first], ones, common & ~(ones ^ any_one), first, np.r_[first[1:], len(owner)]

    def pairs(self, most: int):
        """Positions in ``codes`` of fingerprints of one set within ``most`` bits, in chunks."""
        top = self.levels[-1]
        root = np.searchsorted(top[0], self.sets)
        sizes = np.bincount(np.searchsorted(top[0], self.sets))
        cost = np.cumsum(sizes[root])
        at = 0
        while at < len(self.codes):
            to = max(at + 1, int(np.searchsorted(cost, (cost[at - 1] if at else 0) + FRONTIER, "right")))
            query, node = np.arange(at, to), root[at:to]
            differ = np.zeros(to - at, dtype=np.int64)
            for depth in range(len(self.levels) - 1, -1, -1):
                _, bits, mask, first, end = self.levels[depth]
                differ = differ + np.bitwise_count((self.codes[query] ^ bits[node]) & mask[node])
                near = differ <= most
                query, node, differ = query[near], node[near], differ[near]
                if depth:
                    width = end[node] - first[node]
                    child = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
                    query, differ, node = np.repeat(query, width), np.repeat(differ, width), np.repeat(first[node], width) + child
            later = node > query
            yield self.order[query[later]], self.order[node[later]]
            at = to


def close_links(sets: list[tuple[np.ndarray, np.ndarray]], most: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each (codes, ids), links between ids that connect all codes within ``most`` bits."""
    codes = np.concatenate([c for c, _ in sets])
    sizes = [len(c) for c, _ in sets]
    a = b = np.array([], dtype=np.int64)
    for x, y in GrayIndex(codes, np.repeat(np.arange(len(sets)), sizes)).pairs(most):
        label = spanning_links(np.r_[a, x], np.r_[b, y], len(codes))
        a = np.flatnonzero(label != np.arange(len(codes)))
        b = label[a]
    ids = np.concatenate([i for _, i in sets])
    bounds = np.searchsorted(a, np.cumsum([0, *sizes]))
    return [(ids[a[lo:hi]], ids[b[lo:hi]]) for lo, hi in zip(bounds[:-1], bounds[1:])]


def _linker(most: int):
    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def link(members: pa.Array) -> pa.Array:
        if not len(members):
            return pa.array([], pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))
        rows = members.flatten()
        codes = rows.field("code").to_numpy(zero_copy_only=False).view(np.uint64)
        ids = rows.field("id").to_numpy(zero_copy_only=False)
        cuts = np.cumsum(members.value_lengths().to_numpy(zero_copy_only=False))[:-1]
        found = close_links(list(zip(np.split(codes, cuts), np.split(ids, cuts))), most)
        offsets = np.cumsum([0] + [len(a) for a, _ in found]).astype(np.int32)
        a, b = (np.concatenate([pair[k] for pair in found]) for k in (0, 1))
        return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(a), pa.array(b)], ["a", "b"]))

    return link


def segment_masks(segments: int, agree: int) -> list[int]:
    """Signed masks for every choice of ``agree`` of ``segments`` bit segments."""
    cuts = [round(64 * k / segments) for k in range(segments + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, agree)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2, segments: int | None = None) -> DataFrame:
    """``id``, signed ``fingerprint`` and ``component`` of each document.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component`` is the smallest id that such links reach. Null and
    empty texts have fingerprint 0 and are linked like any other. Rows without
    an id take no part, and repeated rows get equal results. ``segments`` (one more than ``max_bits`` unless given) sets
    how finely fingerprints are grouped before they are compared; more suit
    billions of documents.
    """
    segments = segments or max_bits + 1
    coded = saved(docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("id"), fingerprint_column(text, shingle).alias("fingerprint")))
    codes = saved(coded.groupBy("fingerprint").agg(F.min("id").alias("first")))
    masks = [F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(segment_masks(segments, segments - max_bits))]
    keyed = codes.select("*", F.explode(F.array(*masks)).alias("key"))
    together = groups(keyed, "key", F.struct(F.col("fingerprint").alias("code"), F.col("first").alias("id")))
    near = together.select(F.explode(_linker(max_bits)("members")).alias("link")).select("link.a", "link.b")
    linked = components(near)
    firsts = codes.join(linked, codes["first"] == linked["node"], "left").select("fingerprint", F.coalesce("component", "first").alias("component"))
    return coded.join(firsts, "fingerprint").select("id", "fingerprint", "component")


def without_near_copies(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Rows without an id cannot be named as anyone's copy, so all of them stay.
    Of rows that share an id, one stays.
    """
    kept = free_name("kept", docs)
    first = similar_documents(docs, doc_id, **options).select(F.col("component").alias(kept)).distinct()
    named = docs.where(F.col(doc_id).isNotNull())
    chosen = named.join(first, named[doc_id] == first[kept], "left_semi").dropDuplicates([doc_id])
    return chosen.unionByName(docs.where(F.col(doc_id).isNull()))
