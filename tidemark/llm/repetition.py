"""Stretches of text that repeat themselves, found tile by tile.

A stretch has period q if words q apart are equal. Periods are sought by
octave, from P up to 2P. For each octave a document is cut into overlapping
tiles, one around every 2P-th word, the tile's *boundary*, so that the work on a
tile does not depend on the document's length. Where words repeat at least four
times over, P words from some boundary on equal those a period later, and
Z-functions from the boundary, onwards and backwards, tell how far either goes on.
The parts found in a document's tiles are then joined by period.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import saved

SPACE = r"[\x20\x09-\x0D]+"
#: A run repeats its period this often, and has this many words, at least.
REPEATS = 4
MIN_WORDS = 6
#: Words that a tile covers before and after its boundary, in octaves' lowest periods.
BEFORE, AFTER = 2, 3
RUNS = "array<struct<start:bigint,period:bigint,length:bigint>>"
#: Runs few enough to be sent to every task; with more, texts are shuffled to meet them.
BROADCAST_RUNS = 1_000_000


def tiles(words: list[bytes]) -> Iterator[tuple[int, int, np.ndarray]]:
    """(lowest period, boundary, numbered words) of every tile that may hold part of a run.

    A tile starts ``BEFORE`` periods before its boundary. Others are ruled out
    by comparing a few of the words that would have to be equal.
    """
    numbers = dict(zip(words, range(len(words))))
    ids = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
    low = 1
    while REPEATS * low <= len(ids):
        boundaries = len(ids) // (2 * low)
        blocks = ids[: boundaries * 2 * low].reshape(boundaries, 2 * low)
        block, shift = np.nonzero(blocks[:, low:] == blocks[:, :1])
        at, step = block * 2 * low, 1
        while step <= low and len(at):
            other = at + low + shift + step
            kept = np.flatnonzero(other < len(ids))
            kept = kept[ids[at[kept] + step] == ids[other[kept]]]
            at, shift, step = at[kept], shift[kept], 2 * step
        for boundary in np.unique(at).tolist():
            yield low, boundary, ids[max(0, boundary - BEFORE * low) : boundary + (AFTER + 2) * low]
        low *= 2


def z_function(s: list[int]) -> list[int]:
    """How many items from each place on equal those at the start."""
    z = [len(s)] + [0] * (len(s) - 1)
    left = right = 0
    for k in range(1, len(s)):
        n = min(right - k, z[k - left]) if k < right else 0
        while k + n < len(s) and s[n] == s[k + n]:
            n += 1
        z[k] = n
        if k + n > right:
            left, right = k, k + n
    return z


@lru_cache(maxsize=None)
def shorter_periods(period: int) -> tuple[int, ...]:
    """The longest periods that a text of this period can repeat instead: one for each prime that divides it."""
    primes = (n for n in range(2, period + 1) if period % n == 0 and all(n % k for k in range(2, isqrt(n) + 1)))
    return tuple(period // n for n in primes)


def repeats_in_tile(low: int, boundary: int, ids: list[int]) -> Iterator[tuple[int, int, int]]:
    """(period, start, end) of the words around the boundary that equal those a period later.

    Periods that only repeat a shorter one are left out: such a stretch is a run of the shorter.
    """
    before = min(boundary, BEFORE * low)
    onwards = z_function(ids[before:])
    backwards = None
    for period in range(low, min(2 * low, len(onwards))):
        after = min(onwards[period], AFTER * low)
        if after <= low or any(onwards[p] >= period - p for p in shorter_periods(period)):
            continue
        if backwards is None:
            # The words before the boundary, read backwards, against all words read backwards.
            mirrored = z_function(ids[:before][::-1] + [-1] + ids[: before + 2 * low][::-1])
            backwards = mirrored[before + 1 :][::-1]
        yield period, boundary - min(backwards[before + period - 1], before) if before else boundary, boundary + after


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for n, text in enumerate(batch.column("text")):
            found = [(low, boundary, ids.tobytes()) for low, boundary, ids in tiles((text.as_py() or b"").split())]
            if found:
                columns = [pa.array(column, kind) for column, kind in zip(zip(*found), (pa.int64(), pa.int64(), pa.binary()))]
                row = pa.array([batch.column("row")[n].as_py()] * len(found), pa.string())
                yield pa.RecordBatch.from_arrays([row, *columns], ["row", "low", "boundary", "words"])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [
            (row, *part)
            for row, low, boundary, words in zip(*(column.to_pylist() for column in batch.columns))
            for part in repeats_in_tile(low, boundary, np.frombuffer(words, np.int32).tolist())
        ]
        columns = list(zip(*found)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])], ["row", "period", "start", "end"])


def _runs_by_text(docs: DataFrame, text: str) -> DataFrame:
    """``row``, the text's digest, and its ``runs``, for texts that have any."""
    cut = docs.select(F.md5(text).alias("row"), F.col(text).cast("binary").alias("text")).mapInArrow(_tiles, "row string, low bigint, boundary bigint, words binary")
    # Copies of a text give the same parts, of which one is enough.
    parts = cut.mapInArrow(_parts, "row string, period bigint, start bigint, end bigint").distinct()
    by_period = Window.partitionBy("row", "period").orderBy("start")
    reached = F.max("end").over(by_period.rowsBetween(Window.unboundedPreceding, -1))
    stretches = parts.withColumn("opens", (F.col("start") > F.coalesce(reached, F.lit(-1))).cast("int")).withColumn("stretch", F.sum("opens").over(by_period))
    whole = stretches.groupBy("row", "period", "stretch").agg(F.min("start").alias("start"), (F.max("end") - F.min("start") + F.col("period")).alias("length"))
    runs = whole.where(F.col("length") >= F.greatest(F.lit(MIN_WORDS), REPEATS * F.col("period")))
    return runs.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def _without_repeats(text: Column, runs: Column) -> Column:
    """The words outside all runs and those of each run's first period."""

    @F.arrow_udf("string")
    def collapse(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for content, repeated in zip(texts.to_pylist(), found.to_pylist()):
            if content is not None:
                words = content.split()
                dropped = np.zeros(len(words) + 1, np.int32)
                for run in repeated:
                    dropped[run["start"] + run["period"]] += 1
                    dropped[run["start"] + run["length"]] -= 1
                content = b" ".join(words[k] for k in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)).decode()
            out.append(content)
        return pa.array(out, pa.string())

    return collapse(text.cast("binary"), runs)


def repeated_stretches(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``runs`` and ``collapsed`` for every row.

    ``runs`` lists ``start``, ``period`` and ``length`` in words, by start, then period, of all stretches of
    ``MIN_WORDS`` words or more that hold their smallest period ``REPEATS`` times or
    more and cannot be extended. ``collapsed`` is the text with a single space
    between words, without what each run repeats. Words are runs of anything but
    ASCII white space, compared as written. Null and empty texts have no runs
    and an empty ``collapsed``. Rows with equal ids stay apart.
    """
    found = saved(_runs_by_text(docs, text))
    if (found.agg(F.sum(F.size("runs"))).first()[0] or 0) <= BROADCAST_RUNS:
        found = F.broadcast(found)
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text"), F.md5(text).alias("row")).join(found, "row", "left")
    plain = F.array_join(F.array_remove(F.split("text", SPACE), ""), " ")
    shorter = _without_repeats(F.when(F.col("runs").isNotNull(), F.col("text")), F.col("runs"))
    return rows.select("id", F.coalesce("runs", F.array().cast(RUNS)).alias("runs"), F.coalesce(shorter, plain).alias("collapsed"))
