"""Quality rules, spelling variants and periodic runs against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from tidemark.llm import quality, repetition, spelling

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, words string, runs int, row string, failed int, n bigint"


def frame(spark, texts, ids=None):
    """The texts beside columns whose names the operators use themselves."""
    rows = [(n if ids is None else ids[n], text, "own", 1, "own", 2, 3) for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with repeated lines, words and symbols, and odd ones."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcé", k=rng.randint(1, 6)))
    out = [" ".join(word() for _ in range(n)) for n in (1, 2, 3, 49, 50, 51, 300)]
    for _ in range(60):
        block = [word() for _ in range(rng.randint(1, 12))]
        lead = [word() for _ in range(rng.randint(0, 30))]
        out.append(rng.choice([" ", "\n", " \t"]).join(lead + block * rng.randint(1, 9) + lead[: rng.randint(0, 9)]))
    out += ["a b\n a b\na b\n\n\n \na b", "# * $ % & | < >\n#\n#", "- one\n- two\n• three...", "x " * 3000, "y" * 50000, None, "", " \n\t\x0b", "   ", "Solo"]
    return out + out[:3]


def plain_measures(text):
    words = SPACED.findall(text or "")
    lines = [line for line in (text or "").split("\n") if SPACED.search(line)]
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    repeated = {k + j for k, window in enumerate(windows) if seen[window] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines), len(lines) - len(set(lines)), len(repeated)


def test_every_rule_is_measured_once(spark, texts):
    found = {r.id: r for r in quality.ledger(frame(spark, texts)).collect()}
    assert len(found) == len(texts)
    for n, text in enumerate(texts):
        row = found[n]
        assert tuple(row)[1:7] == plain_measures(text), text
        short, repetitive = row.n_words < 50, 2 * row.n_repeat_words > row.n_words
        assert row.failed & quality.mask("few_words", "repeated_words") == quality.mask(*["few_words"] * short, *["repeated_words"] * repetitive)
    assert quality.ledger(frame(spark, [])).count() == 0


def test_policies_and_ablations_read_the_ledger(spark, texts):
    docs = frame(spark, texts)
    ledger = quality.ledger(docs)
    failed = [r.failed for r in ledger.collect()]
    kept = quality.without_low_quality(docs, quality.LENIENT)
    assert kept.columns == docs.columns
    assert kept.count() == sum(not f & quality.mask(*quality.LENIENT.rules) for f in failed) > 0
    for row in quality.ablations(ledger, quality.LENIENT, quality.STANDARD).collect():
        policy = {p.version: p for p in (quality.LENIENT, quality.STANDARD)}[row.version]
        every, one = quality.mask(*policy.rules), quality.mask(row.rule)
        assert (row.n_docs, row.n_kept) == (len(texts), sum(not f & every for f in failed))
        assert (row.n_failed, row.n_alone) == (sum(bool(f & one) for f in failed), sum(f & every == one for f in failed))
    assert quality.ablations(ledger.limit(0), quality.STANDARD).count() == 0


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + 1 :] == b[k + 1 :] or a[k:] == b[k + 1 :] or a[k + 1 :] == b[k:]


@pytest.mark.parametrize("block_rows", [spelling.BLOCK_ROWS, 5])
def test_spelling_forms(spark, monkeypatch, block_rows):
    """Small blocks cut even the places that few words share."""
    monkeypatch.setattr(spelling, "BLOCK_ROWS", block_rows)
    rng = random.Random(4)
    stems = ["".join(rng.choices("abéÿ", k=rng.randint(7, 11))) for _ in range(25)]
    counts = Counter()
    for stem in stems:
        counts[stem] += rng.choice([3, 40, 400])
        for _ in range(12):
            at = rng.randrange(len(stem))
            counts[rng.choice([stem[:at] + stem[at + 1 :], stem[:at] + "b" + stem[at + 1 :], stem[:at] + "a" + stem[at:]])] += rng.choice([1, 2, 3, 30])
    counts["a" * 300] = counts["a" * 301] = 2
    counts |= {"kettena": 3, "kettenab": 40, "kettenabb": 500}
    running = [w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(running)
    texts = [" ".join(running[k::7]) for k in range(7)] + [None, "", "1 2", "Short ÀB", "ABCDEFG-abcdefg"]
    counts["abcdefg"] = 2
    words = {w: n for w, n in counts.items() if len(w) > 6 and n > 1}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {w: min((-words[v], v) for v in near[w]) for w in words if near[w]}
    form = {w: (v, -n) for w, (n, v) in form.items() if -n >= 10 * words[w]}
    found = spelling.spelling_forms(frame(spark, texts)).collect()
    assert len(found) == len(words)
    for row in found:
        root = row.word
        while root in form:
            root = form[root][0]
        assert (row.n, row.n_near, row.form, row.form_n, row.root) == (words[row.word], len(near[row.word]), *form.get(row.word, (None, None)), root)
    assert any(form.get(v) for v, _ in form.values())


def test_no_words_have_no_forms(spark):
    assert spelling.spelling_forms(frame(spark, [None, "", "short words"])).count() == 0
    assert spelling.spelling_forms(frame(spark, [])).count() == 0


def test_pivots_are_the_cheapest_disjoint_grams():
    cost = {0: 5, 1: 1, 2: 4, 3: 9}
    assert spelling.pivots([(0, 0), (1, 1), (2, 2)], cost, 2) == [(0, 0), (2, 2)]
    assert spelling.pivots([(0, 0), (1, 3), (2, 5), (3, 7)], cost, 2) == [(1, 3), (2, 5)]


def plain_runs(words):
    out = []
    for q in range(1, len(words) // 4 + 1):
        k = 0
        while k + q < len(words):
            end = k
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            stretch = words[k : end + q]
            if len(stretch) >= max(6, 4 * q) and not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                out.append((k, q, len(stretch)))
            k = end + 1
    return sorted(out)


@pytest.mark.parametrize("broadcast", [repetition.BROADCAST_RUNS, 0])
def test_periodic_runs(spark, monkeypatch, texts, broadcast):
    monkeypatch.setattr(repetition, "BROADCAST_RUNS", broadcast)
    texts = [t for t in texts if t != "x " * 3000]
    found = {r.id: r for r in repetition.repeated_stretches(frame(spark, texts)).collect()}
    assert len(found) == len(texts)
    for n, text in enumerate(texts):
        words = SPACED.findall(text or "")
        runs = plain_runs(words)
        assert [(r.start, r.period, r.length) for r in found[n].runs] == runs, text
        assert found[n].collapsed == " ".join(w for k, w in enumerate(words) if not any(s + q <= k < s + size for s, q, size in runs))
    assert max(Fraction(size, q) for text in texts for _, q, size in plain_runs(SPACED.findall(text or ""))) > 8


def test_long_and_repeated_rows_keep_their_runs(spark):
    texts = ["x " * 9000, "x " * 9000, None, "a b c d " * 3000 + "e", "a b c d " * 3000 + "e"]
    rows = repetition.repeated_stretches(frame(spark, texts, [None, None, None, 7, 7])).collect()
    assert sorted((r.id or 0, len(r.runs), len(r.collapsed)) for r in rows) == [(0, 0, 0), (0, 1, 1), (0, 1, 1), (7, 1, 9), (7, 1, 9)]
    assert repetition.repeated_stretches(frame(spark, [])).count() == 0
