"""Personal data in texts: patterns propose, checksums confirm, context weighs."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "national_id")
SPANS = "array<struct<start:int,rank:int,kind:string,end:int,score:double>>"

LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start at the first digit of a run, and giving digits back
# never helps; saying so keeps long runs of digits linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN_START = re.compile(r"\b[A-Z]{2}[0-9]{2}(?=\x20?[A-Z0-9])")
#: Characters of an account number, by country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
        30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
IBANS = {n: re.compile(rf"[A-Z0-9]{{4}}(?:\x20?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + rf"\x20?[A-Z0-9]{{{n % 4}}}" * (n % 4 > 0) + r"\b") for n in set(IBAN_LENGTHS.values())}
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

#: Score of a span by its pattern and checks, before its context is read.
BASE_SCORE = {"email": 0.8, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.7, "national_id": 0.3}
#: Words that make a kind more likely when they stand close to a span.
CONTEXT = {
    "email": re.compile(r"mail|contact|write|address", re.I),
    "ip": re.compile(r"\bip\b|address|host|server|login", re.I),
    "card": re.compile(r"card|visa|credit|payment|\bpay\b", re.I),
    "phone": re.compile(r"phone|call|\btel|mobile|fax|contact", re.I),
    "iban": re.compile(r"iban|account|bank|transfer", re.I),
    "national_id": re.compile(r"\bssn\b|social security|national id", re.I),
}
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.2
#: Kinds that only context can confirm, with the score they need.
NEEDED_SCORE = {"national_id": 0.5}


def digits_of(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def luhn(digits: list[int]) -> bool:
    """Every second digit from the right counts double, less 9 if above 9."""
    doubled = (2 * d - 9 * (d > 4) for d in digits[-2::-2])
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """Country and check digits move to the end; letters count from 10."""
    compact = account.replace(" ", "")
    return 15 <= len(compact) <= 34 and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers of the length that their country prescribes.

    Other letters and digits may look like the start of one; the search goes on right after those.
    """
    at = 0
    while start := IBAN_START.search(text, at):
        at = start.end()
        length = IBAN_LENGTHS.get(start[0][:2])
        match = IBANS[length].match(text, start.start()) if length else None
        if match and mod_97(match[0]):
            at = match.end()
            yield match.span()


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their ``@`` so that long words stay linear."""
    last = 0
    for domain in DOMAIN.finditer(text):
        start = domain.start()
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < domain.start():
            last = domain.end()
            yield start, last


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that match a kind's pattern and pass its checks."""
    if "@" in text:
        for start, end in emails(text):
            yield "email", start, end
    if text.count(".") > 2:
        for m in IP.finditer(text):
            if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                yield "ip", *m.span()
    for m in CARD.finditer(text):
        if m.end() - m.start() > 13 and 14 <= len(digits := digits_of(m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(digits_of(m[0])) <= 15:
                yield "phone", *m.span()
    for start, end in accounts(text):
        yield "iban", start, end
    if text.count("-") > 1:
        for m in NATIONAL_ID.finditer(text):
            yield "national_id", *m.span()


def spans(text: str | None) -> list[tuple[int, int, str, int, float]]:
    """Confirmed spans as (start, rank of kind, kind, end, score), in order."""
    found = []
    for kind, start, end in proposals(text or ""):
        around = text[max(0, start - CONTEXT_CHARS) : start] + "\n" + text[end : end + CONTEXT_CHARS]
        score = min(1.0, BASE_SCORE[kind] + CONTEXT_BONUS * bool(CONTEXT[kind].search(around)))
        if score >= NEEDED_SCORE.get(kind, 0):
            found.append((start, KINDS.index(kind), kind, end, score))
    return sorted(found)


def personal_data(text: str) -> Column:
    """Spans of personal data in a text column, by start.

    ``start`` and ``end`` count code points, the end excluded. Null and empty
    texts have no spans. Spans of one kind never overlap; those of two kinds may.
    """
    names = ("start", "rank", "kind", "end", "score")

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int32()), ("score", pa.float64())]))
        return pa.array([[dict(zip(names, span)) for span in spans(text.as_py())] for text in texts], kind)

    return find.asNondeterministic()(text)


def listed(found: Column) -> Column:
    """Spans as text, ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
