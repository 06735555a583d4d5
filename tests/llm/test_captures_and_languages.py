"""URL lists as of the fetch day, language identification and the pipeline."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import language, url_lists

ENTRIES = [
    (1, "Example.org", "block", date(2024, 1, 10)),
    (2, "example.org", "unlist", date(2024, 3, 1)),
    (3, "good.example.org", "allow", date(2024, 2, 1)),
    (4, "good.example.org", "unlist", date(2024, 2, 5)),
    (5, "example.com", "block", date(2024, 5, 5)),
    (6, "example.com", "review", date(2024, 5, 5)),
    (7, "org", "review", date(2023, 1, 1)),
    (8, None, "block", date(2023, 1, 1)),
    (9, "example.net", None, date(2023, 1, 1)),
    (10, "example.net", "block", None),
]
URLS = [
    "https://good.example.org/a",
    "HTTP://user:pw@Example.org:80?q",
    "http://notexample.org",
    "https://www.example.com./x",
    "example.com",
    "mailto:someone",
    "http://",
    "",
    None,
    "https://" + "a." * 60 + "example.net/" + "x" * 5000,
]
DAYS = [date(2023, 12, 31), date(2024, 1, 9), date(2024, 1, 10), date(2024, 2, 4), date(2024, 2, 5), date(2024, 3, 1), date(2024, 5, 5), None]
HOSTS = ["good.example.org", "example.org", "notexample.org", "www.example.com", None, None, None, None, None, "a." * 60 + "example.net"]


def in_force(host: str | None, day: date | None) -> tuple[str | None, str | None]:
    """The longest listed domain above ``host`` on ``day``, by trying each."""
    labels = host.split(".") if host and day else []
    for k in range(len(labels)):
        domain = ".".join(labels[k:])
        valid = [(on, n, action) for n, name, action, on in ENTRIES if name and action and on and name.lower() == domain and on <= day]
        if valid and max(valid)[2] != "unlist":
            return domain, max(valid)[2]
    return None, None


def test_captures_are_judged_as_of_their_day(spark):
    entries = spark.createDataFrame(ENTRIES, "entry_id bigint, domain string, action string, listed_on date")
    rows = [(url, day and datetime(day.year, day.month, day.day, 23, 59), "own", "own") for url in URLS for day in DAYS]
    captures = spark.createDataFrame(rows, "url string, fetched_at timestamp, host string, list_action string")
    judged = url_lists.judge(captures, entries)
    assert judged.columns == [*captures.columns, "listed_domain", "list_action_"]
    want = [(url, day, *in_force(host, day)) for url, host in zip(URLS, HOSTS) for day in DAYS]
    found = [(r.url, r.fetched_at and r.fetched_at.date(), r.listed_domain, r.list_action_) for r in judged.collect()]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert judged.where("host = 'own' and list_action = 'own'").count() == len(rows)
    assert url_lists.judge(captures.limit(0), entries).count() == 0
    assert url_lists.judge(captures, entries.limit(0)).where("list_action_ is null").count() == len(rows)


SYLLABLES = {"xx": ["ba", "lo", "mi"], "yy": ["sché", "rün", "tz"], "zz": ["да", "ни", "ко"]}


def made_up(rng: np.random.Generator, lang: str, n: int) -> str:
    """Text of invented words, with syllables of their own for each language."""
    return " ".join("".join(rng.choice(SYLLABLES[lang], rng.integers(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = np.random.default_rng(0)
    rows = [(n, made_up(rng, lang, rng.integers(3, 200)), lang, f"s{n % 4}", 1.5) for n in range(600) for lang in [list(SYLLABLES)[n % 3]]]
    odd = [(1000, None, "xx", None, None), (1001, "", None, "s1", None), (1002, "123 !?", "yy", "s1", None), (1003, made_up(rng, "zz", 20000), None, None, None), (1004, "\0", "xx", "s2", 0.0)]
    return spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string, source string, found double")


def test_held_out_languages(labelled):
    net = language.learn(labelled.where("doc_id % 4 <> 2"))
    assert net.languages == list(SYLLABLES)
    found = {r.doc_id: r for r in language.identify(labelled, net, "guess").collect()}
    held_out = [r for r in found.values() if r.doc_id % 4 == 2 and r.doc_id < 1000]
    assert sum(r.guess.lang == r.lang for r in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r.guess.score <= 1 for r in found.values())
    assert [found[n].guess.lang for n in range(1000, 1005)] == ["und", "und", "und", "zz", "und"]
    kept = language.in_known_language(labelled, net)
    assert kept.columns == labelled.columns and kept.count() == 601


def test_nothing_to_learn(labelled):
    net = language.learn(labelled.limit(0))
    assert language.identify(labelled, net, "guess").where("guess.lang = 'und'").count() == labelled.count()
    with pytest.raises(ValueError, match="no language"):
        language.in_known_language(labelled, net)
    assert language.in_known_language(labelled.limit(0), net).count() == 0
    single = language.learn(labelled.where("lang = 'xx'"))
    assert {r.lang for r in language.identify(labelled, single, "guess").select("guess.lang").collect()} == {"xx", "und"}


def test_fast_responses_equal_the_convolution():
    rng = np.random.default_rng(3)
    net = language.new_net(["a", "b"], rng)
    windows = rng.integers(0, 256, (5, language.WINDOW)).astype(np.uint8)
    embedded = net.weights["bytes"][windows]
    slow = []
    for width in language.WIDTHS:
        places = [embedded[:, at : at + width].reshape(5, -1) @ net.weights[f"conv{width}"] for at in range(language.WINDOW - width + 1)]
        slow.append(np.max(places, axis=0))
    assert np.allclose(language.responses(net.tables(), windows), np.maximum(np.concatenate(slow, axis=1), 0), atol=1e-4)


def test_pipeline(spark, labelled, tmp_path):
    folder = f"file://{tmp_path}"
    leak = "one two three four five six seven eight nine ten eleven"
    extra = [(2000, f"{made_up(np.random.default_rng(1), 'xx', 80)} {leak}", "xx", "s1", 0.0)]
    copies = labelled.where("doc_id < 50").withColumn("doc_id", F.col("doc_id") + 5000)
    docs = labelled.union(copies).union(spark.createDataFrame(extra, labelled.schema))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q1", leak)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == [*docs.columns, "shard"]
    ids = {r.doc_id for r in found.select("doc_id").collect()}
    assert ids and not ids & {1000, 1001, 1002, 1004, 2000} and max(ids) < 5000
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_samples_of_very_common_languages(spark):
    keys = spark.range(40_000_000)
    assert 5 <= keys.where(language.sampled("id", F.lit(5e-7))).count() <= 40
    assert keys.limit(1000).where(language.sampled("id", F.lit(2.0))).count() == 1000
