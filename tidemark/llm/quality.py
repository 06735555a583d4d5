"""Quality rules as a ledger of failure bits, read by versioned policies.

Every rule is evaluated once per document. What was measured and which rules
failed are kept, one bit for each rule, so that a new policy, or the question
what a single rule costs, never needs the texts again.

A null text counts as an empty one, which fails for want of words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import free_name

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
BULLETS = r"^[\x20\x09-\x0D]*[-*•]"
ELLIPSIS = r"(\.\.\.|…)[\x20\x09-\x0D]*$"

#: What fails a document. A rule's place is its bit in stored ledgers: add new
#: rules at the end and never reuse a place. The thresholds but the first and
#: the sixth are those published for filtering web text.
RULES = {
    "few_words": "n_words < 50",
    "many_words": "n_words > 100000",
    "word_length": "word_chars < 3 * n_words or word_chars > 10 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "cut_lines": "10 * n_cut_lines > 3 * n_lines",
    "bullet_lines": "10 * n_bullet_lines > 9 * n_lines",
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_cut_lines", "n_bullet_lines")


def mask(*rules: str) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """A version of the rules that a document must not fail."""

    version: str
    rules: tuple[str, ...]


#: Only length and repetition count.
LENIENT = Policy("lenient-1", ("few_words", "repeated_words"))
STANDARD = Policy("standard-1", tuple(RULES))


def _words_in_repeats(windows: str) -> Column:
    """Words covered by windows that occur twice, from the sorted windows.

    Equal windows are neighbours there; each match marks the places of both.
    """
    places = lambda s: [s["at"], s["at"] + 1, s["at"] + 2]
    equal = F.zip_with(
        windows,
        F.slice(windows, F.lit(2), F.size(windows)),
        lambda a, b: F.when(a["window"] == b["window"], F.array(*places(a), *places(b))).otherwise(F.array().cast("array<int>")),
    )
    return F.size(F.array_distinct(F.flatten(equal)))


def ledger(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, the measurements and ``failed``, the bits of all failed rules, for every row.

    Words are runs of anything but ASCII white space, compared as written.
    ``n_lines`` counts lines that hold a word, ``n_dup_lines`` those equal to an
    earlier one, and ``n_repeat_words`` the words in runs of three that the text
    holds more than once. Rows are independent: repeated ids stay apart.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(
        F.col(doc_id).alias("id"),
        (F.length(content) - F.length(F.translate(content, SYMBOLS, ""))).alias("n_symbols"),
        F.array_remove(F.split(content, SPACE), "").alias("words"),
        F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.length(F.translate(content, " \t\n\x0b\f\r", "")).alias("word_chars"),
    )
    # Joining with a null gives null, so the last two words start no window.
    after = lambda k: F.slice("words", F.lit(k + 1), F.size("words"))
    joined = lambda a, b: F.concat(a, F.lit(" "), b)
    runs = F.zip_with(F.zip_with("words", after(1), joined), after(2), joined)
    sorted_runs = F.sort_array(F.transform(runs, lambda run, at: F.struct(run.alias("window"), at.alias("at"))))
    windowed = split.withColumn("windows", sorted_runs)
    matching = lambda pattern: F.size(F.filter("lines", lambda line: line.rlike(pattern)))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.col("word_chars"),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _words_in_repeats("windows"),
        "n_cut_lines": matching(ELLIPSIS),
        "n_bullet_lines": matching(BULLETS),
    }
    measured = windowed.select("id", *(counts[name].cast("long").alias(name) for name in MEASURES))
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long") for bit, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed)


def passes(failed: Column, policy: Policy) -> Column:
    """Whether a document with these failure bits meets the policy."""
    return failed.bitwiseAND(F.lit(mask(*policy.rules))) == 0


def ablations(judged: DataFrame, *policies: Policy) -> DataFrame:
    """What each rule of each policy costs, from a ledger.

    ``version``, ``rule``, ``n_docs``, ``n_kept`` by the whole policy, ``n_failed`` by
    this rule, and ``n_alone``, the documents that leaving this rule out would
    bring back. Documents are first counted by their bits, so that only a row for
    each combination is shuffled. An empty ledger has no rows.
    """
    rules = [(p.version, rule, mask(*p.rules), mask(rule)) for p in policies for rule in p.rules]
    choices = F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in zip(("version", "rule", "all", "one"), r))) for r in rules))
    patterns = judged.groupBy("failed").agg(F.count("*").alias("n"))
    each = patterns.select("failed", "n", F.inline(choices)).withColumn("hit", F.expr("failed & all"))
    total = lambda condition: F.sum(F.when(F.expr(condition), F.col("n")).otherwise(0))
    return each.groupBy("version", "rule").agg(
        F.sum("n").alias("n_docs"),
        total("hit = 0").alias("n_kept"),
        total("(failed & one) <> 0").alias("n_failed"),
        total("hit = one").alias("n_alone"),
    )


def without_low_quality(docs: DataFrame, policy: Policy = STANDARD, text: str = "text") -> DataFrame:
    """The documents that meet the policy, with the columns they had."""
    row = free_name("row", docs)
    whole = docs.select(F.struct(*docs.columns).alias(row), F.col(text).alias("text"))
    return ledger(whole, row).where(passes(F.col("failed"), policy)).select("id.*")
