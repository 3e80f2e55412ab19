"""URL filters: fixed rules first, then the reputation of the host.

Reputation comes from labelled pages.  Few pages say little about a host, so its share of bad
pages is drawn towards that of its registered domain, and the domain's towards that of its
suffix.  How strongly is estimated from how much the children of one parent differ
(beta-binomial priors, method of moments).  A page is blocked when even the lower bound of
its host's bad share lies above a limit.  A host without labelled pages has the share of its
domain, or else of its suffix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import join_small, lower_ascii, shared_table

#: The least and the greatest number of pages that a parent's share may weigh.
WEAKEST, STRONGEST = 1.0, 1000.0
#: Whole words of gambling, drug sales, adult content, advertising and link farms.
SPAM_TERMS = ("casino", "casinos", "bet", "bets", "betting", "gambling", "jackpot", "poker", "slots", "pills", "viagra", "cialis",
              "adult", "escort", "escorts", "porn", "sex", "xxx", "ads", "adserver", "spam")


def host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matched_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, null where none fits.

    A rule such as ``("block", "example.com/de/")`` fits the host and all its subdomains if
    the path starts with the rule's.
    """
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        own_host, _, rest = rule.partition("/")
        fits = ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(f"/{rest}")
        found, verdict = F.when(fits, rule).otherwise(found), F.when(fits, action).otherwise(verdict)
    return found, verdict


def spam_page(url: Column, html: Column) -> Column:
    """A page's outcome: true if its url or title has a spam term; null (not labelled) without both."""
    title = F.regexp_extract(html, r"(?is)<title\b[^>]*>(.*?)</title>", 1)
    told = lower_ascii(F.concat_ws(" ", url, title))
    return F.when(url.isNotNull() | html.isNotNull(), told.rlike(f"(?<![a-z])(?:{'|'.join(SPAM_TERMS)})(?![a-z])"))


def _shrunk(children: DataFrame, parents: DataFrame, parent: str) -> DataFrame:
    """Posterior of each child (``n``, ``bad``) under the prior that its siblings give; without pages, the prior."""
    share = F.try_divide("bad", "n")
    spread = children.join(parents.select(parent, F.col("mean").alias("prior")), parent).groupBy(parent).agg(
        F.first("prior").alias("prior"), F.sum("n").alias("pages"), F.count_if(F.col("n") > 0).alias("members"),
        F.try_divide(F.sum(F.col("n") * F.pow(share - F.col("prior"), 2)), F.sum("n")).alias("variance"))
    even = F.col("prior") * (1 - F.col("prior"))
    excess = F.col("variance") - even * F.try_divide("members", "pages")
    strength = F.when(excess > 0, (even - F.col("variance")) / excess).when(F.col("pages") == 0, WEAKEST).otherwise(STRONGEST)
    spread = spread.select(parent, "prior", F.greatest(F.lit(WEAKEST), F.least(F.lit(STRONGEST), strength)).alias("k"))
    total = F.col("n") + F.col("k")
    return children.join(spread, parent).withColumn("mean", (F.col("bad") + F.col("k") * F.col("prior")) / total) \
        .withColumn("weight", total).drop("prior", "k")


def host_reputation(pages: DataFrame, z: float = 1.645, long_suffixes: tuple[str, ...] = ("co.uk", "com.au", "co.jp")) -> DataFrame:
    """``host``, ``mean``, ``low`` of every host from pages with ``host`` and the outcome ``bad`` (null: not labelled).

    ``long_suffixes`` are the suffixes of two labels below which domains are registered.
    """
    stats = pages.groupBy("host").agg(F.count("bad").alias("n"), F.count_if("bad").alias("bad"))
    two = F.substring_index("host", ".", -2)
    suffix = F.when(two.isin(*long_suffixes), two).otherwise(F.substring_index("host", ".", -1))
    registered = F.when(two.isin(*long_suffixes), F.substring_index("host", ".", -3)).otherwise(two)
    stats = stats.withColumns({"suffix": suffix, "registered": registered})
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    domains = stats.groupBy("registered", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums).withColumn("mean", (F.col("bad") + 1) / (F.col("n") + 2))
    hosts = _shrunk(stats, _shrunk(domains, suffixes, "suffix"), "registered")
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return hosts.select("host", "mean", (F.col("mean") - z * deviation).alias("low"))


def judge(pages: DataFrame, rules: list[tuple[str, str]], most_bad: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every row.

    ``pages`` has ``page_id``, ``url`` and the outcome ``bad``.  A null url has an empty host
    and path.  Repeated rows are judged alike.
    """
    parsed = shared_table(pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "bad"), "urls")
    low = shared_table(host_reputation(parsed).select("host", "low"), "hosts")
    rule, verdict = matched_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("low") > most_bad, "block").otherwise("allow")
    return join_small(parsed, low, "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_host).alias("verdict"), "low")
