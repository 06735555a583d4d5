"""The document operators against plain-Python versions of what they compute."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm import decontamination, mixing, passages, personal_data, sharding, simhash, token_counts

SCHEMA = "doc_id bigint, text string, lang string, source string, found string, copies int, shard int"


def prose(rng: np.random.Generator, n: int) -> str:
    return " ".join(f"w{k}" for k in rng.zipf(1.3, n) % 500)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: prose, near and exact copies, and odd ones."""
    rng = np.random.default_rng(5)
    base = [prose(rng, n) for n in (3, 12, 60, 200, 400)]
    copies = [base[3], base[3] + " end", base[4].upper(), base[4] + "\n" + base[2], base[2].replace("w1 ", "x1 ", 1)]
    return [*base, *copies, None, "", " \n\t", "é" * 5000, "7" * 3000, "a" * 20000 + "@", "Solo", " x y\x0b z"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(n, t, "en", f"s{n % 3}" if n % 4 else None, "own", 1, 2) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_benchmark_passages(spark, docs, texts):
    items = [("q1", texts[3][40:400]), ("q2", "solo"), ("q3", None), ("q4", ""), ("q5", texts[4]), ("q5", texts[4]), (None, texts[2]), ("a,b", "W1! w1")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    want = {}
    for n, text in enumerate(texts):
        words, hit, ids = WORD.findall(lower(text)), set(), set()
        for item, item_text in items:
            own = WORD.findall(lower(item_text))
            size = min(10, len(own))
            windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if size else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    ids |= {item} - {None}
        want[n] = (len(words), len(hit), sorted(ids))
    for block_bytes in (decontamination.BLOCK_BYTES, 900):
        found = decontamination.contamination(docs, benchmark, block_bytes=block_bytes).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == want
    clean = decontamination.without_benchmark_text(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {n for n, (_, hits, _) in want.items() if not hits}
    assert decontamination.contamination(empty(spark), benchmark).count() == 0
    assert decontamination.without_benchmark_text(docs, benchmark.limit(0)).count() == len(texts)


def plain_fingerprint(text: str | None) -> int:
    words = SPACED.findall(lower(text))
    shingles = [" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def reachable(nodes: list, linked) -> dict:
    """Smallest node that each one reaches."""
    label = {n: n for n in nodes}
    for a, b in combinations(nodes, 2):
        if linked(a, b) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {n: low if at == high else at for n, at in label.items()}
    return label


def test_near_copies(spark, docs, texts):
    codes = {n: plain_fingerprint(t) for n, t in enumerate(texts)}
    want = reachable(list(codes), lambda a, b: (codes[a] ^ codes[b]).bit_count() <= 2)
    found = simhash.similar_documents(docs).collect()
    assert {r.id: (r.fingerprint % (1 << 64), r.component) for r in found} == {n: (codes[n], want[n]) for n in codes}
    kept = simhash.without_near_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert simhash.without_near_copies(unnamed).count() == len(texts)
    assert simhash.without_near_copies(empty(spark)).count() == 0


def test_gray_index_finds_all_close_pairs():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    codes = np.unique(np.concatenate([centres, *(centres ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) for _ in range(30))]))
    sets = rng.integers(0, 3, len(codes))
    found = {tuple(sorted(pair)) for a, b in simhash.GrayIndex(codes, sets).pairs(2) for pair in zip(a.tolist(), b.tolist())}
    want = {(i, j) for i, j in combinations(range(len(codes)), 2) if sets[i] == sets[j] and int(codes[i] ^ codes[j]).bit_count() <= 2}
    assert found == want and want


def test_large_groups_are_cut_into_blocks_without_losing_links(spark, monkeypatch):
    rows = spark.range(300).select(F.lit("hot").alias("key"), F.col("id").alias("code"))
    arrays = simhash.groups(rows, "key", F.col("code"), group_rows=40).collect()
    met = {pair for row in arrays for pair in combinations(sorted(row.members), 2)}
    assert len(met) == 300 * 299 // 2
    assert max(len(row.members) for row in arrays) < 160


def test_shards(spark, docs, texts):
    rows = {r.id: r for r in sharding.shard_slots(docs, 4).collect()}
    sizes = {n: len((t or "").encode()) + 16 for n, t in enumerate(texts)}
    assert {n: r["size"] for n, r in rows.items()} == sizes
    assert all(r.text_crc32 == zlib.crc32((texts[n] or "").encode()) for n, r in rows.items())
    in_order = [rows[n] for n in sorted(rows)]
    assert [r.shard for r in in_order] == sorted(r.shard for r in in_order)
    slots, total = defaultdict(list), sum(sizes.values())
    for r in in_order:
        slots[r.shard].append(r.slot)
    assert all(s == list(range(len(s))) for s in slots.values())
    for shard in slots:
        assert sum(r["size"] for r in in_order if r.shard == shard) <= total / 4 + max(sizes.values())
    placed = sharding.with_shard(docs, 4)
    assert placed.columns == [*docs.columns, "shard_"]
    assert {r.doc_id: r.shard_ for r in placed.collect()} == {n: r.shard for n, r in rows.items()}
    assert sharding.shard_slots(empty(spark), 4).count() == sharding.with_shard(empty(spark), 4).count() == 0
    doubled = sharding.shard_slots(docs.union(docs), 4)
    assert doubled.count() == doubled.select("shard", "slot").distinct().count() == 2 * len(texts)


def test_equal_documents_make_equal_shards(spark):
    even = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("x" * 84).alias("text"))
    assert {r["count"] for r in sharding.shard_slots(even, 40).groupBy("shard").count().collect()} == {100}


def plain_targets(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + n % 3 for n, s in enumerate(order)}
    target, open_, left = {}, set(order), sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > 3 * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: 3 * sizes[s] for s in over}
        left -= sum(3 * sizes[s] for s in over)
        open_ -= over
    return target


def test_mix_reaches_its_targets(spark):
    rng = np.random.default_rng(2)
    rows = [(n, " ".join("x" * (1 + n % 5) for _ in range(rng.integers(0, 60))), ["b", "a", None, "é", "Z", "hot", "hot"][n % 7] if n % 50 else "rare") for n in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = mixing.mix(frame).collect()
    assert {r.id: r["size"] for r in found} == {n: len(t.split()) for n, t, _ in rows}
    source, sizes, taken = {n: s for n, _, s in rows}, defaultdict(int), defaultdict(int)
    for r in found:
        sizes[source[r.id]] += r["size"]
        taken[source[r.id]] += r["size"] * r.copies
    want = plain_targets(sizes)
    for r in found:
        assert r.source_size == sizes[source[r.id]] and r.target == pytest.approx(want[source[r.id]])
        assert 0 <= r.copies <= 3
    assert all(abs(taken[s] - want[s]) <= 120 for s in sizes)
    assert sorted(found) == sorted(mixing.mix(frame.repartition(7)).collect())
    copies = {r.id: r.copies for r in found if r.copies}
    assert {r.doc_id: r["count"] for r in mixing.mixed_documents(frame).groupBy("doc_id").count().collect()} == copies


def test_mix_of_odd_rows(spark, docs):
    mixed = mixing.mixed_documents(docs.union(docs))
    assert mixed.columns == docs.columns and mixed.count()
    assert mixing.mixed_documents(empty(spark)).count() == 0
    nothing = docs.withColumn("text", F.lit(None).cast("string"))
    assert {r.copies for r in mixing.mix(nothing).collect()} == {0}


def test_token_counts_and_their_cache(spark, docs, texts, tmp_path):
    import os

    from sentencepiece import SentencePieceProcessor

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encode = SentencePieceProcessor(model_file=model).encode
    cache = f"file://{tmp_path}/counts"
    want = {n: (len((t or "").encode()), len(encode(t or ""))) for n, t in enumerate(texts)}
    for frame in (docs.where("doc_id < 6"), docs, docs.union(docs)):
        found = token_counts.count_tokens(frame, model, cache).collect()
        assert {r.id: (r.n_bytes, r.n_tokens) for r in found} == {r.doc_id: want[r.doc_id] for r in frame.collect()}
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count() == len({t or "" for t in texts})
    assert token_counts.count_tokens(empty(spark), model, cache).count() == 0


BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_check(kind: str, match: str) -> bool:
    digits = [int(c) for c in re.findall("[0-9]", match)]
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "phone":
        return 10 <= len(digits) <= 15
    if kind == "card":
        doubled = [d if n % 2 == 0 else sum(divmod(2 * d, 10)) for n, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return True


def test_personal_data_matches_the_patterns():
    """All numbers and addresses are made up."""
    rng = np.random.default_rng(4)
    parts = ["a@b.c", "_d@e.f", "@g.h", "a.b+c@x-y.zz.org", "1.2.3.4", ".5.6", "256.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+44 20", " ", ", ", "é", "007.0.0.1", "@", ".", "+", "-", "mail ", "12"]
    for _ in range(4000):
        text = "".join(rng.choice(parts, rng.integers(1, 12)))
        want = [(m.start(), k, kind, m.end()) for k, (kind, pattern) in enumerate(BASE.items()) for m in re.finditer(pattern, text) if plain_check(kind, m[0])]
        assert [s[:4] for s in personal_data.spans(text) if s[2] in BASE] == sorted(want), text


def test_checksums_and_context():
    """The account, the identity number and the text around them are made up."""
    kinds = lambda text: [s[2] for s in personal_data.spans(text)]
    assert kinds("Pay to GB82 WEST 1234 5698 7654 32 today") == ["iban"]
    # Example numbers from public descriptions of the format, not real accounts.
    austrian, belgian = "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034"
    for text in (f"{austrian} BIC X", f"{austrian} {belgian}", f"{belgian} {austrian} 2024", f"AB12 {belgian}"):
        found = [text[start:end] for start, _, kind, end, _ in personal_data.spans(text) if kind == "iban"]
        assert found == sorted((a for a in (austrian, belgian) if a in text), key=text.index)
    assert kinds("Pay to GB83 WEST 1234 5698 7654 32 today") == []
    assert kinds("SSN: 078-05-1120") == ["national_id"] and kinds("Part 078-05-1120") == []
    near, far = (personal_data.spans(text)[0][4] for text in ("call +1 555 010 9999", "sum +1 555 010 9999"))
    assert near > far


def test_personal_data_column(docs, texts):
    found = docs.select("doc_id", personal_data.personal_data("text").alias("s")).select("doc_id", personal_data.listed(F.col("s")).alias("s")).collect()
    assert {r.doc_id: r.s for r in found} == {n: ",".join(f"{k}:{a}:{b}" for a, _, k, b, _ in personal_data.spans(t)) for n, t in enumerate(texts)}


def test_shared_passages(spark):
    rng = np.random.default_rng(8)
    passage, other = prose(rng, 70), prose(rng, 55)
    edited = passage.replace(passage.split()[30], "changed", 1)
    own = [prose(rng, 40) for _ in range(6)]
    rows = {
        1: f"{own[0]}\n{passage}",
        2: f"{passage.upper()}\n{own[1]}",
        3: f"{own[2]}\n{edited}\n{own[3]}",
        4: f"{other}\n{other}\nshort line",
        5: f"short line\n{own[4]}",
        6: None,
        7: "",
    }
    frame = spark.createDataFrame([(k, t, "own") for k, t in rows.items()], "doc_id bigint, text string, gone string")
    found = passages.shared_passages(frame).collect()
    assert {(r.id, r.paragraph, r.group_id, r.kept) for r in found} == {(1, 1, 1, True), (2, 0, 1, False), (3, 1, 1, False)}
    assert all(rows[r.id][r.start : r.end] == rows[r.id].split("\n")[r.paragraph] for r in found)
    rest = {r.doc_id: r.text for r in passages.without_repeated_passages(frame).collect()}
    assert rest == rows | {2: own[1], 3: f"{own[2]}\n{own[3]}"}
    assert passages.shared_passages(frame.limit(0)).count() == 0


def test_passages_inside_other_paragraphs(spark):
    """Each shared passage of the made-up texts stands in the middle of a line."""
    rng = np.random.default_rng(10)
    own = [prose(rng, 300).replace("w", f"{k}é") for k in range(6)]
    passages_in = [prose(rng, n) for n in (50, 51, 90)]
    rows = [(k, f"{own[k]} {passages_in[k % 3]}  {own[k][::-1]}") for k in range(5)] + [(5, own[5]), (6, None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = passages.shared_passages(frame).collect()
    assert {(r.id, r.group_id, r.kept) for r in found} == {(0, 0, True), (3, 0, False), (1, 1, True), (4, 1, False)}
    texts = dict(rows)
    for r in found:
        assert r.paragraph is None and r.n_words >= passages.MIN_WORDS
        assert texts[r.id][r.start : r.end] == passages_in[r.id % 3]
        assert len(texts[r.id][r.start : r.end].split()) == r.n_words
    rest = dict(passages.without_repeated_passages(frame).collect())
    changed = {k for k, text in rows if rest[k] != text}
    assert changed == {3, 4}


def test_passages_in_short_lines(spark):
    """Made-up verse of ten words a line; one word in 45 of the copy is changed."""
    rng = np.random.default_rng(12)
    words = [f"v{k}" for k in rng.integers(0, 5000, 450)]
    edited = [f"{word}x" if k % 45 == 22 else word for k, word in enumerate(words)]
    verse, copy = ("\n".join(" ".join(text[k : k + 10]) for k in range(0, len(text), 10)) for text in (words, edited))
    short = "\n".join(" ".join(words[k : k + 8]) + " z" for k in range(0, 32, 8))
    rows = {1: verse, 2: f"{prose(rng, 40)}\n{copy}", 3: short, 4: f"{prose(rng, 30)}\n{short}"}
    found = passages.shared_passages(spark.createDataFrame(list(rows.items()), "doc_id bigint, text string")).collect()
    joined = [r for r in found if r.paragraph is not None]
    assert {(r.id, r.group_id, r.kept) for r in joined} == {(1, 1, True), (2, 1, False), (3, 3, True), (4, 3, False)}
    assert all(len(rows[r.id][r.start : r.end].split()) == r.n_words for r in found)
    assert [rows[4][r.start : r.end] for r in joined if r.id == 4] == [short]


def test_short_lines_are_joined():
    lines = [f"a{k} b c d e f" for k in range(60)]
    text = "\n".join(lines)
    found = passages.blocks(text)
    assert [word for block in found for word in block[3]] == text.encode().split()
    assert all(len(block[3]) >= passages.MIN_WORDS and text[block[1] : block[2]].encode().split() == block[3] for block in found)
    later = passages.blocks("\n".join(["one more line", *lines]))
    assert len(found) > 2 and found[-1][3] == later[-1][3]
    assert [block[0] for block in passages.blocks("x\n\n" + "y " * 30 + "\nz")] == [0, 2, 3]


def test_passages_inside_copied_paragraphs(spark):
    """Two made-up paragraphs share a passage, and each has a copy."""
    rng = np.random.default_rng(11)
    passage = prose(rng, 80)
    first, second = (f"{prose(rng, 200).replace('w', f'{k}a')} {passage} {prose(rng, 200).replace('w', f'{k}b')}" for k in range(2))
    frame = spark.createDataFrame([(1, first), (2, first), (3, second), (4, second)], "doc_id bigint, text string")
    inside = [r for r in passages.shared_passages(frame).collect() if r.paragraph is None]
    assert {(r.id, r.group_id, r.kept) for r in inside} == {(1, 1, True), (2, 1, False), (3, 1, False), (4, 1, False)}
    rest = dict(passages.without_repeated_passages(frame).collect())
    assert rest[1] == first and rest[2] == rest[4] == ""
    assert rest[3] == second.replace(passage, "")


@pytest.mark.parametrize(
    ("spans", "want"),
    [([(0, 2)], "cd ef\ngh"), ([(3, 5)], "ab\n ef\ngh"), ([(3, 8)], "ab\ngh"), ([(9, 11)], "ab\ncd ef"), ([(3, 8), (9, 11)], "ab"), ([(0, 11), (3, 5)], "")],
)
def test_cut_spans(spans, want):
    assert passages.without_spans("ab\ncd ef\ngh", spans) == want


def test_links_connect_what_similar_pairs_connect():
    rng = np.random.default_rng(9)
    members = [(bytes([n]), frozenset((rng.integers(0, 4) * 100 + rng.permutation(24)[:21]).tolist())) for n in range(60)]
    want = reachable([m[0] for m in members], lambda a, b: passages.similar(members[a[0]][1], members[b[0]][1]))
    pairs = {frozenset((link["a"], link["b"])) for link in passages.links(members)}
    assert reachable([m[0] for m in members], lambda a, b: frozenset((a, b)) in pairs) == want


