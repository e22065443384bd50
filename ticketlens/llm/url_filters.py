"""URL judgement by prefix rules and an exact host list kept in cascaded Bloom filters.

The host list is encoded against the complete set of hosts in the corpus. The first filter
holds the listed hosts, the second those unlisted hosts that the first lets through by mistake,
the third the listed hosts that the second catches, and so on until no mistake is left. A host
of the corpus is listed exactly when the first filter that lacks it is an even one, so the
answer has no error and needs no join with the list.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.bloom import KEY_BITS, filter_words, holds
from ticketlens.llm.tables import stored, table

#: Host and path prefix with the verdict; the longest rule that fits decides.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

#: Share of a host's pages that rules must block before the host itself is listed.
LISTED_SHARE = 0.5

#: Most 64-bit words of one filter: 8 MB. Longer lists are split by key hash into several cascades.
MOST_WORDS = 1 << 20


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is ``host`` or a parent domain and whose path starts ``path``."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, rest = rule.partition("/")
        same = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(same & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


class FilterCascade:
    """Exact membership of the keys of a fixed universe in a list.

    ``keys`` has a ``key`` column without nulls or repeats and a boolean ``listed``: all keys
    that will ever be asked for. Each level is stored as a single row of at most 8 MB.
    """

    def __init__(self, keys: DataFrame) -> None:
        self.levels: list[tuple[DataFrame, int]] = []
        inside, outside = keys.where("listed").select("key"), keys.where("not listed").select("key")
        while count := inside.count():
            words = math.ceil(count * KEY_BITS / 64)
            bits = stored(filter_words(inside, len(self.levels), words), "url_filters")
            self.levels.append((bits, words))
            mistaken = stored(outside.where(self._holds(F.col("key"), len(self.levels) - 1)), "url_filters")
            inside, outside = mistaken, inside

    def _holds(self, key: Column, level: int) -> Column:
        return holds(*self.levels[level], key, level)

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self._holds(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def _listed_hosts(judged: DataFrame) -> DataFrame:
    """Every host once, with whether rules block at least half of its pages."""
    blocked = F.avg(F.when(F.col("ruled") == "block", 1.0).otherwise(0.0))
    return judged.groupBy(F.col("host").alias("key")).agg((blocked >= LISTED_SHARE).alias("listed"))


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Allow or block every page by its URL.

    The longest rule that fits host and path decides. Pages without a rule are blocked if their
    host is listed: a host is when the rules block at least half of its pages.

    ``pages`` needs ``page_id`` and a string ``url``; other columns are ignored. Returns a row
    per input row: ``page_id``, ``host``, ``path``, ``rule`` (null without one) and ``verdict``.
    A null URL, or one without ``://``, has an empty host and path and no rule. Repeated rows
    and null ids pass through; an empty table gives an empty result. ``rules`` maps
    ``host/path`` prefixes to ``allow`` or ``block`` and becomes part of the query plan.
    """
    rules = RULES if rules is None else rules
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    verdicts = [F.when(F.col("rule") == key, F.lit(verdict)) for key, verdict in rules.items()]
    judged = (pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
              .withColumn("rule", rule).withColumn("ruled", F.coalesce(*verdicts, F.lit(None).cast("string"))))
    keys = stored(_listed_hosts(judged), "url_filters")
    listed, unlisted = keys.agg(F.count_if("listed"), F.count_if(~F.col("listed"))).first()
    # a filter holds the listed keys, or the hundredth of the others that it takes for listed
    shares = math.ceil(max(listed, unlisted / 50, 1) * KEY_BITS / (64 * MOST_WORDS))
    parts = []
    for share in range(shares):
        mine = F.pmod(F.xxhash64(F.lit("share"), "key"), F.lit(shares)) == share
        cascade = FilterCascade(keys.where(mine))
        method = F.when(cascade.contains(F.col("key")), "block").otherwise("allow")
        parts.append(judged.withColumn("key", F.col("host")).where(mine)
                     .select("page_id", "host", "path", "rule", F.coalesce("ruled", method).alias("verdict")))
    return reduce(DataFrame.unionAll, parts)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on every URL of the ``pages`` table."""
    return judge_urls(table(spark, data_dir, "pages"))
