"""URL filtering against block lists that change over time.

A list is a log of dated entries that put a domain on a list or take it off.
Each entry holds until the next one for the same domain. A capture is judged by
the entries in force on the day it was fetched, not by the latest list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import free_name

#: Scheme, user and port go; what remains of the authority is the host.
HOST = r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)"
#: No entry ends later than this.
FOREVER = "9999-12-31"


def host(url: str) -> Column:
    """Lower-case host of an absolute URL without a final dot, else null."""
    found = F.rtrim(F.regexp_extract(url, HOST, 1), F.lit("."))
    return F.when(found != "", F.lower(found))


def domains(name: str) -> Column:
    """A host and all domains above it: ``a.b.org``, ``b.org``, ``org``."""
    labels = F.split(name, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def validity(entries: DataFrame) -> DataFrame:
    """``domain``, ``action`` and the days ``since`` and ``until`` (excluded) of each entry.

    ``entries`` has ``domain``, ``action``, ``listed_on`` and ``entry_id``. Of
    several entries for a domain on one day, the one with the highest id
    counts, so a domain has at most one interval a day. Entries without
    domain, action or day are ignored.
    """
    valid = entries.where("domain is not null and action is not null and listed_on is not null")
    daily = valid.groupBy(F.lower("domain").alias("domain"), F.col("listed_on").alias("since")).agg(F.max(F.struct("entry_id", "action"))["action"].alias("action"))
    following = F.lead("since").over(Window.partitionBy("domain").orderBy("since"))
    return daily.withColumn("until", F.coalesce(following, F.lit(FOREVER).cast("date")))


def judge(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """``captures`` with ``listed_domain`` and ``list_action`` as of their fetch day.

    The entry for the longest domain that covers the host decides; an entry
    with the action ``unlist`` leaves the decision to shorter domains. Both
    columns are null where no entry is in force, or where the URL has no
    host or the capture no time. Days follow the session's time zone.

    Captures are first reduced to distinct hosts and days, so a very common host
    is looked up once a day however many pages it has. Intervals are joined by
    domain and month: they are repeated for each month that they touch and that
    has captures.
    """
    name, day = free_name("host", captures), free_name("day", captures)
    dated = captures.withColumn(name, host(url)).withColumn(day, F.to_date(fetched))
    visits = dated.where(F.col(name).isNotNull() & F.col(day).isNotNull()).select(F.col(name).alias("host"), F.col(day).alias("day")).distinct()
    asked = visits.select("host", "day", F.trunc("day", "month").alias("month"), F.explode(domains("host")).alias("domain"))
    span = visits.agg(F.trunc(F.min("day"), "month"), F.max("day")).first()
    first, last = (F.lit(day).cast("date") for day in span)
    intervals = validity(entries).where((F.col("until") > first) & (F.col("since") <= last))
    months = F.sequence(F.greatest(F.trunc("since", "month"), first), F.least(F.date_sub("until", 1), last), F.expr("interval 1 month"))
    monthly = intervals.select("domain", "action", "since", "until", F.explode(months).alias("month"))
    in_force = asked.join(monthly, ["domain", "month"]).where("since <= day and day < until and action <> 'unlist'")
    longest = F.max(F.struct(F.length("domain").alias("size"), "domain", "action"))
    decided = in_force.groupBy("host", "day").agg(longest.alias("entry"))
    verdicts = decided.select(F.col("host").alias("of_host"), F.col("day").alias("of_day"), F.col("entry.domain").alias("listed_domain"), F.col("entry.action").alias("list_action"))
    joined = dated.join(verdicts, (F.col(name) == F.col("of_host")) & (F.col(day) == F.col("of_day")), "left")
    results = [verdicts[c].alias(free_name(c, captures)) for c in ("listed_domain", "list_action")]
    return joined.select(*(dated[c] for c in captures.columns), *results)
