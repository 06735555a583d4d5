"""Passages that several documents share, exactly or nearly.

Texts are compared paragraph by paragraph: long lines, and short ones joined. MinHash values of a paragraph's
word shingles, banded for high recall, bring similar paragraphs together; the
exact Jaccard similarity of their shingles confirms each link, and connected
paragraphs form a group of which one occurrence is kept.

A passage can also stand in the middle of paragraphs that differ otherwise. Texts
therefore choose runs of words by their hashes alone, so that equal passages
choose equal runs. Around runs that several documents chose, the texts are compared
word by word, and what they have in common is reported as well.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import takewhile

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tidemark.llm.components import components, groups
from tidemark.llm.frames import Scratch, free_name
from tidemark.llm.words import LOWER_CASE, shingle_hashes, spaced_words

SHINGLE = 5
SIMILARITY = 0.8
#: Shorter paragraphs and runs are phrases that many texts may share by right.
MIN_WORDS = 20
#: One in so many short lines ends the paragraph to which such lines are joined.
JOINED_LINES = 8
#: A passage of this many words is found wherever it stands.
PASSAGE_WORDS = 50
#: Words next to a run that may hold no other chosen run of the same passage.
REACH = PASSAGE_WORDS - MIN_WORDS
#: With 10 bands of 4 values, paragraphs at the similarity limit meet with a chance of 99.4 %.
BANDS = 10
BAND_ROWS = 4
#: Paragraphs that one task compares with each other.
GROUP_ROWS = 512

#: A number to mix in and an odd factor for each MinHash value.
MIXED_IN, FACTORS = np.random.default_rng(1).integers(0, 1 << 31, size=(2, BANDS * BAND_ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
#: An odd number and its inverse modulo 2^64, and a number for each octet.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
OCTETS = np.random.default_rng(2).integers(1, 1 << 63, size=256, dtype=np.uint64)
WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: The same white space for text that is not encoded.
WORDS = re.compile(r"[^ \t\n\v\f\r]+")
RUNS = "array<struct<hash:bigint,word:bigint,start:bigint,end:bigint>>"
PARAGRAPHS = "array<struct<nth:int,start:int,end:int,n_words:int,digest:binary,bands:array<bigint>>>"


def bands(hashes: np.ndarray) -> list[int]:
    """One number for each band of the MinHash values of a set of shingles."""
    upper = (hashes >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(BANDS * BAND_ROWS, np.iinfo(np.uint32).max)
    for at in range(0, len(upper), 4096):
        lowest = np.minimum(lowest, ((upper[at : at + 4096] ^ MIXED_IN) * FACTORS).min(axis=1))
    return [xxh3_64_intdigest(part.tobytes(), k) - (1 << 63) for k, part in enumerate(lowest.reshape(BANDS, BAND_ROWS))]


def blocks(text: str) -> list[tuple[int, int, int, list[bytes]]]:
    """Paragraphs as (number of the first line, start, end, words).

    A line of ``MIN_WORDS`` words is a paragraph. Shorter lines in a row are joined
    to paragraphs of at least as many words, which end at empty lines and at lines
    that their own hash picks, so that equal lines are joined alike wherever they
    stand. What is left at the end of such a row belongs to the paragraph before it.
    """
    found: list[tuple[int, int, int, list[bytes]]] = []
    row: list[tuple[int, int, int, list[bytes]]] = []
    is_open, start = False, 0

    def close_row() -> None:
        if len(row) > 1 and len(row[-1][3]) < MIN_WORDS:
            _, _, end, words = row.pop()
            nth, first, _, others = row.pop()
            row.append((nth, first, end, others + words))
        found.extend(row)
        row.clear()

    for nth, line in enumerate(text.split("\n")):
        words, end = spaced_words(line.encode()), start + len(line)
        if len(words) >= MIN_WORDS:
            close_row()
            found.append((nth, start, end, words))
            is_open = False
        elif words and is_open:
            row[-1][3].extend(words)
            row[-1] = (*row[-1][:2], end, row[-1][3])
        elif words:
            row.append((nth, start, end, words))
            is_open = True
        if is_open and len(row[-1][3]) >= MIN_WORDS:
            is_open = bool(words) and xxh3_64_intdigest(b" ".join(words)) % JOINED_LINES != 0
        start = end + 1
    close_row()
    return found


def paragraphs(text: str, words_hashed: np.ndarray, known: dict[bytes, list[int]]) -> list[dict]:
    """The paragraphs of at least ``MIN_WORDS`` words. ``known`` has the bands of those seen before."""
    first = np.arange(max(0, len(words_hashed) - SHINGLE + 1))
    shingles = range_hashes(words_hashed, first, first + SHINGLE)
    found, at = [], 0
    for nth, start, end, words in blocks(text):
        if len(words) >= MIN_WORDS:
            digest = xxh3_128_digest(b" ".join(words))
            if digest not in known:
                known[digest] = bands(shingles[at : at + len(words) - SHINGLE + 1])
            found.append({"nth": nth, "start": start, "end": end, "n_words": len(words), "digest": digest, "bands": known[digest]})
        at += len(words)
    return found


def similar(a: frozenset, b: frozenset) -> bool:
    """Whether the Jaccard similarity reaches the limit."""
    if min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
        return False
    common = len(a & b)
    return common >= SIMILARITY * (len(a) + len(b) - common)


def links(members: list[tuple[bytes, frozenset]]) -> list[dict]:
    """Links that connect the same members as all similar pairs do."""
    found: list[dict] = []
    clusters: list[list[tuple[bytes, frozenset]]] = []
    for digest, shingles in members:
        touched = [any(similar(shingles, other) for _, other in cluster) for cluster in clusters]
        joined = [cluster for cluster, touches in zip(clusters, touched) if touches]
        found += [{"a": digest, "b": cluster[0][0]} for cluster in joined]
        clusters = [cluster for cluster, touches in zip(clusters, touched) if not touches]
        clusters.append([(digest, shingles), *(member for cluster in joined for member in cluster)])
    return found


def _link_column(members: str) -> Column:
    @F.arrow_udf("array<struct<a:binary,b:binary>>")
    def confirm(groups: pa.Array) -> pa.Array:
        found = []
        for group in groups:
            rows = ((m["digest"], frozenset(shingle_hashes(m["words"].split(b" "), SHINGLE).tolist())) for m in group.as_py())
            found.append(links(list(rows)))
        return pa.array(found, pa.list_(pa.struct([("a", pa.binary()), ("b", pa.binary())])))

    return confirm(members)


def _wanted_words(text: str, wanted: str) -> Column:
    """Digest and words of the wanted paragraphs, without those that are not in this text."""

    @F.arrow_udf("array<struct<digest:binary,words:binary>>")
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        found = []
        for whole, spans in zip(texts.to_pylist(), places.to_pylist()):
            rows = ((s["digest"], b" ".join(spaced_words((whole or "")[s["start"] : s["end"]].encode()))) for s in spans)
            found.append([{"digest": digest, "words": words} for digest, words in rows if xxh3_128_digest(words) == digest])
        return pa.array(found, pa.list_(pa.struct([("digest", pa.binary()), ("words", pa.binary())])))

    return cut(text, wanted)


@lru_cache(maxsize=64)
def _powers(base: np.uint64, size: int) -> np.ndarray:
    return np.cumprod(np.full(size, base))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash, modulo 2^64, of each range of ``values``; equal ranges have equal ones."""
    size = 1 << len(values).bit_length()
    sums = np.r_[np.uint64(0), np.cumsum(values * _powers(BASE, size)[: len(values)])]
    mixed = (sums[ends] - sums[starts]) * _powers(INVERSE, size)[starts]
    return (mixed ^ (mixed >> np.uint64(32))) * BASE


def hashed_words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of each word in lower case, and the code points where it starts and ends."""
    octets = np.frombuffer(text.encode().translate(LOWER_CASE), np.uint8)
    edges = np.flatnonzero(np.diff(np.r_[True, WHITE_SPACE[octets], True]))
    starts, ends = edges[::2], edges[1::2]
    points = np.r_[0, np.cumsum(octets & 0xC0 != 0x80)]
    return range_hashes(OCTETS[octets], starts, ends), points[starts], points[ends]


def chosen_runs(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash, first word, start and end of some runs of ``MIN_WORDS`` hashed words.

    Each ``PASSAGE_WORDS`` consecutive words hold the run with the lowest hash
    among theirs, whatever stands around them.
    """
    if len(words) < PASSAGE_WORDS:
        return np.empty((0, 4), np.int64)
    first = np.arange(len(words) - MIN_WORDS + 1)
    hashes = range_hashes(words, first, first + MIN_WORDS).view(np.int64)
    reach = REACH + 1
    word = np.unique(sliding_window_view(hashes, reach).argmin(axis=1) + np.arange(len(hashes) - reach + 1))
    return np.stack([hashes[word], word, starts[word], ends[word + MIN_WORDS - 1]], axis=1)


def _search_column(text: str) -> Column:
    """The paragraphs and the chosen runs of each text."""
    fields = [("nth", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("n_words", pa.int32()), ("digest", pa.binary()), ("bands", pa.list_(pa.int64()))]

    @F.arrow_udf(f"struct<paragraphs:{PARAGRAPHS},runs:{RUNS}>")
    def search(texts: pa.Array) -> pa.Array:
        known: dict[bytes, list[int]] = {}
        cut, chosen = [], [np.empty((0, 4), np.int64)]
        for value in texts:
            whole = value.as_py() or ""
            words, starts, ends = hashed_words(whole)
            cut.append(paragraphs(whole, words, known))
            chosen.append(chosen_runs(words, starts, ends))
        offsets = np.cumsum([0, *map(len, chosen[1:])]).astype(np.int32)
        rows = pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(chosen).T.copy()], ["hash", "word", "start", "end"])
        return pa.StructArray.from_arrays([pa.array(cut, pa.list_(pa.struct(fields))), pa.ListArray.from_arrays(offsets, rows)], ["paragraphs", "runs"])

    return search(text)


def _shared_runs(runs: DataFrame, scratch: Scratch) -> DataFrame:
    """Chosen runs that at least two documents have.

    Here and below, what is known of each hash or group is saved before it is joined
    to the places: only then can Spark split the places of a very common one."""
    several = runs.groupBy("hash").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low <> high").select("hash")
    return runs.join(scratch.saved(several, "shared_hashes"), "hash")


def _anchors(runs: DataFrame, paragraphs: DataFrame, scratch: Scratch) -> DataFrame:
    """The runs that shared paragraphs do not account for, each with its ``first`` place.

    Paragraphs account for a run if all its occurrences lie in those of the same
    groups. The first place is, if possible, one that no repeated paragraph has, so
    that the run outlives the removal of repeats. ``company`` stands for the
    documents that share a run, and for the one that keeps it.
    """
    both = runs.withColumn("last", F.col("end") - 1).unionByName(
        paragraphs.select("id", "start", F.col("start").alias("last"), F.struct("end", "group_key", "kept").alias("paragraph")), allowMissingColumns=True
    )
    for place in ("start", "last"):
        before = F.last("paragraph", ignorenulls=True).over(Window.partitionBy("id").orderBy(place))
        both = both.withColumn(f"at_{place}", F.when(before["end"] > F.col(place), before))
    groups_of = F.when(F.col("at_start").isNotNull() & F.col("at_last").isNotNull(), F.concat("at_start.group_key", "at_last.group_key"))
    repeated = F.coalesce(~F.col("at_start.kept") & ~F.col("at_last.kept"), F.lit(False))
    marked = both.where("hash is not null").select("id", "hash", "word", "start", "end", groups_of.alias("groups"), repeated.alias("repeated"))
    placed = scratch.saved(marked, "runs_in_groups")
    holders = placed.groupBy("hash").agg(
        F.min(F.struct("repeated", "id", "word")).alias("first"),
        F.min("id").alias("low"),
        F.max("id").alias("high"),
        F.bit_xor(F.xxhash64("id")).alias("all"),
        (F.count("groups") == F.count("*")).alias("inside"),
        (F.min("groups") == F.max("groups")).alias("alike"),
    )
    company = F.unhex(F.md5(F.concat_ws(" ", "first.id", "low", "high", "all").cast("binary")))
    rest = holders.where("not (inside and alike)").select("hash", F.struct("first.id", "first.word").alias("first"), company.alias("company"))
    return placed.select("id", "hash", "word", "start", "end").join(scratch.saved(rest, "first_places"), "hash")


def surroundings(text: str, runs: list[dict]) -> list[dict]:
    """The runs, each with up to ``REACH`` words ``before`` and ``after`` it, in lower case.

    Runs that do not stand in this text are left out.
    """
    text = text.encode().translate(LOWER_CASE).decode()
    words = [match.span() for match in WORDS.finditer(text)]
    found = []
    for run in runs:
        word, start, end = run["word"], run["start"], run["end"]
        final = word + MIN_WORDS - 1
        if final < len(words) and words[word][0] == start and words[final][1] == end:
            before = text[words[max(0, word - REACH)][0] : start]
            found.append(run | {"before": before, "after": text[end : words[min(len(words) - 1, final + REACH)][1]]})
    return found


def common_words(a: str, b: str, backwards: bool = False) -> tuple[int, int, int]:
    """How many words ``a`` and ``b`` begin with alike, and the characters they take in each.

    Counted from the end if ``backwards``.
    """
    in_a = list(WORDS.finditer(a))
    in_b = in_a if a == b else list(WORDS.finditer(b))
    if backwards:
        in_a, in_b = in_a[::-1], in_b[::-1]
    n = len(in_a) if a == b else sum(1 for _ in takewhile(lambda pair: pair[0][0] == pair[1][0], zip(in_a, in_b)))
    if not n:
        return 0, 0, 0
    if backwards:
        return n, len(a) - in_a[n - 1].start(), len(b) - in_b[n - 1].start()
    return n, in_a[n - 1].end(), in_b[n - 1].end()


def _with_surroundings(anchors: DataFrame, named: DataFrame) -> DataFrame:
    fields = [("hash", pa.int64()), ("word", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("before", pa.string()), ("after", pa.string())]

    @F.arrow_udf("array<struct<hash:bigint,word:bigint,start:bigint,end:bigint,before:string,after:string>>")
    def look(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.array([surroundings(t.as_py() or "", r.as_py()) for t, r in zip(texts, runs)], pa.list_(pa.struct(fields)))

    by_document = anchors.groupBy("id").agg(F.collect_list(F.struct("hash", "word", "start", "end")).alias("runs"))
    return named.join(by_document, "id").select("id", F.explode(look("text", "runs")).alias("run")).select("id", "run.*")


def _common_column(mine: tuple[str, str], theirs: tuple[str, str]) -> Column:
    """Common words and characters on both sides of a run, for two of its places."""
    names = ("words_before", "my_before", "their_before", "words_after", "my_after", "their_after")

    @F.arrow_udf(f"struct<{','.join(f'{name}:bigint' for name in names)}>")
    def compare(a: pa.Array, b: pa.Array, c: pa.Array, d: pa.Array) -> pa.Array:
        rows = zip(a.to_pylist(), b.to_pylist(), c.to_pylist(), d.to_pylist())
        found = [dict(zip(names, common_words(a, c, backwards=True) + common_words(b, d))) for a, b, c, d in rows]
        return pa.array(found, pa.struct([(name, pa.int64()) for name in names]))

    return compare(*mine, *theirs)


def _extended(anchors: DataFrame, named: DataFrame, scratch: Scratch) -> DataFrame:
    """Each run with the words around it that it shares with its first place.

    The first place itself reaches as far as any other does. ``word`` and ``stop``
    number the first word and the one after the last.
    """
    placed = scratch.saved(_with_surroundings(anchors, named), "surroundings")
    owners = anchors.select("hash", "first.id", "first.word", "company").dropDuplicates(["hash"])
    # Joined by place, not by hash alone, so that a very common run spreads over many tasks.
    firsts = placed.join(owners, ["hash", "id", "word"]).dropDuplicates(["hash"])
    firsts = firsts.select("hash", "company", *(F.col(name).alias(f"first_{name}") for name in ("id", "word", "start", "end", "before", "after")))
    met = placed.join(scratch.saved(firsts, "firsts"), "hash").where("id <> first_id or word <> first_word")
    met = met.withColumn("common", _common_column(("before", "after"), ("first_before", "first_after")))

    def reach(prefix: str, whose: str) -> Column:
        own = {name: F.col(prefix + name) for name in ("id", "word", "start", "end")}
        return F.struct(
            own["id"].alias("id"),
            own["word"].alias("anchor"),
            (own["word"] - F.col("common.words_before")).alias("word"),
            (own["word"] + MIN_WORDS + F.col("common.words_after")).alias("stop"),
            (own["start"] - F.col(f"common.{whose}_before")).alias("start"),
            (own["end"] + F.col(f"common.{whose}_after")).alias("end"),
        )

    both = met.select("company", F.col("first_id").alias("group_id"), F.explode(F.array(reach("", "my"), reach("first_", "their"))).alias("place")).select("company", "group_id", "place.*")
    return both.groupBy("id", "company", "group_id", "anchor").agg(*(least(name).alias(name) for name, least in (("word", F.min), ("start", F.min), ("stop", F.max), ("end", F.max))))


def _stretches(runs: DataFrame) -> DataFrame:
    """Runs of the same company that overlap or touch, joined."""
    in_order = Window.partitionBy("id", "company").orderBy("word", "anchor")
    apart = F.col("word") > F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = runs.withColumn("apart", apart.cast("int")).withColumn("stretch", F.coalesce(F.sum("apart").over(in_order), F.lit(0)))
    whole = numbered.groupBy("id", "company", "group_id", "stretch").agg(
        F.min("start").cast("int").alias("start"), F.max("end").cast("int").alias("end"), (F.max("stop") - F.min("word")).cast("int").alias("n_words")
    )
    return whole.select("id", F.lit(None).cast("int").alias("paragraph"), "start", "end", "n_words", "group_id", F.col("company").alias("group_key"), (F.col("id") == F.col("group_id")).alias("kept"))


def shared_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every occurrence of a passage that at least two documents share.

    ``id``, ``paragraph`` (its first line, from 0), ``start`` and ``end`` (code points, the end
    excluded), ``n_words``, ``group_id`` (smallest id of a document that has the
    passage), ``group_key`` (its digest) and ``kept``, true for the first
    occurrence by id and paragraph. Documents without text or id have no
    passages. Rows that share an id count as one document.

    Where documents share a passage inside paragraphs that are not similar,
    ``paragraph`` is null. Such passages of ``PASSAGE_WORDS`` words are always
    found, shorter ones by chance, and reach as far as the text agrees with that of
    ``group_id``. Those that the same documents share form a group, and they are
    kept in ``group_id``, the first document that has them outside repeated
    paragraphs. Passages are not listed apart where paragraphs of one group hold
    all their occurrences.
    """
    named = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    scratch = Scratch(docs.sparkSession, "passages")
    searched = scratch.saved(named.select("id", _search_column("text").alias("found")), "searched")
    found = searched.select("id", F.explode("found.paragraphs").alias("p")).select("id", "p.*")
    distinct = found.groupBy("digest").agg(F.min(F.struct("id", "nth", "start", "end")).alias("place"), F.first("bands").alias("bands"))
    distinct = scratch.saved(distinct, "distinct")
    keyed = distinct.select("digest", F.explode("bands").alias("key"))
    met = groups(keyed, "key", F.col("digest"), GROUP_ROWS).select(F.array_sort("members").alias("members")).distinct()
    met = scratch.saved(met.withColumn("met", F.monotonically_increasing_id()), "met").select("met", F.explode("members").alias("digest"))
    wanted = distinct.join(met.select("digest").distinct(), "digest").select("digest", "place.*")
    by_document = wanted.groupBy("id").agg(F.collect_list(F.struct("start", "end", "digest")).alias("wanted"))
    cut_out = named.join(by_document, "id").select(F.explode(_wanted_words("text", "wanted")).alias("found"))
    words = scratch.saved(cut_out.select("found.*").dropDuplicates(["digest"]), "words")
    together = met.join(words, "digest").groupBy("met").agg(F.collect_list(F.struct("digest", "words")).alias("members"))
    linked = components(scratch.saved(together.select(F.explode(_link_column("members")).alias("link")).select("link.a", "link.b"), "links"))
    scratch.drop("distinct", "met", "words")
    placed = found.drop("bands").join(linked, found["digest"] == linked["node"], "left").withColumn("group_key", F.coalesce("component", "digest"))
    spread = placed.groupBy("group_key").agg(F.min(F.struct("id", "nth")).alias("first"), F.max("id").alias("last")).where("first.id <> last")
    similar_ones = placed.join(scratch.saved(spread, "spread"), "group_key").select(
        "id", F.col("nth").alias("paragraph"), "start", "end", "n_words", F.col("first.id").alias("group_id"), "group_key", (F.struct("id", "nth") == F.col("first")).alias("kept")
    )
    similar_ones = scratch.saved(similar_ones, "similar")
    runs = _shared_runs(searched.select("id", F.explode("found.runs").alias("run")).select("id", "run.*"), scratch)
    anchors = scratch.saved(_anchors(runs, similar_ones, scratch), "anchors")
    scratch.drop("searched", "links", "spread", "shared_hashes", "runs_in_groups", "first_places")
    return similar_ones.unionByName(_stretches(_extended(anchors, named, scratch)))


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the spans; lines that lose all they have go entirely."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    rest, at = [], 0
    for start, end in merged:
        rest.append(text[at:start])
        whole_line = (start == 0 or text[start - 1] == "\n") and text[end : end + 1] == "\n"
        at = end + whole_line
    rest.append(text[at:])
    left = "".join(rest)
    return left.removesuffix("\n") if at >= len(text) else left


def _cut_column(text: str, spans: str) -> Column:
    @F.arrow_udf("string")
    def cut(texts: pa.Array, gone: pa.Array) -> pa.Array:
        pairs = ((t.as_py(), g.as_py()) for t, g in zip(texts, gone))
        return pa.array([t if t is None or not g else without_spans(t, [(s["start"], s["end"]) for s in g]) for t, g in pairs], pa.string())

    return cut(text, spans)


def without_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` whose texts lack all but the first occurrence of each shared passage."""
    key, gone = free_name("passage_key", docs), free_name("gone", docs)
    repeats = shared_passages(docs, doc_id, text).where("not kept").groupBy(F.col("id").alias(key)).agg(F.collect_set(F.struct("start", "end")).alias(gone))
    shortened = docs.join(repeats, docs[doc_id] == repeats[key], "left")
    return shortened.withColumn(text, _cut_column(text, gone)).select(*docs.columns)
