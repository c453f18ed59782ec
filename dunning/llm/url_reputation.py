"""URL filtering by explicit rules and, where none fits, by the reputation of the host.

A host's share of bad pages is estimated from its labelled pages. Few labels
say little, so the estimate is drawn towards that of the registered domain,
which in turn is drawn towards that of the suffix, and that towards the share
over all pages. How strongly depends on how much the groups of that level
differ, which the data themselves tell. A host without labels is judged by the
nearest of these levels that has some.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Public suffixes of more than one label, below which names are registered.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp", "com.br", "com.mx",
                 "com.ar", "com.co", "com.pe", "com.tr", "com.cn", "co.in", "co.kr", "co.za")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for NULL or without ``://``."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    found = [F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return F.translate(found[0], upper, lower), found[1]


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest (verdict, host/path) rule that fits, and its verdict; NULL for both if none fits.

    A rule fits its host and all subdomains when the path starts with the rule's.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, pattern in sorted(rules, key=lambda r: len(r[1])):
        name, _, rest = pattern.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(f"/{rest}"))
        rule, verdict = F.when(fits, pattern).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _suffix(host: Column) -> Column:
    return F.when(F.substring_index(host, ".", -2).isin(*LONG_SUFFIXES), F.substring_index(host, ".", -2)).otherwise(
        F.substring_index(host, ".", -1)
    )


def _domain(host: Column) -> Column:
    return F.when(F.substring_index(host, ".", -2).isin(*LONG_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(
        F.substring_index(host, ".", -2)
    )


def _strength(groups: DataFrame) -> float:
    """How many pages the prior of a level counts for: a beta-binomial fitted by moments to its groups (n, bad)."""
    n, bad = F.col("n").cast("double"), F.col("bad").cast("double")
    s = groups.agg(F.sum(n).alias("n"), F.sum(bad).alias("bad"), F.sum(n * n).alias("nn"), F.count("*").alias("k"),
                   F.sum(bad * bad / n).alias("sq")).first()
    if not s.n or s.k < 2 or s.bad in (0, s.n):
        return 10.0
    mean = s.bad / s.n
    spread = s.sq - s.n * mean * mean  # between the groups, weighted by their size
    noise = (s.k - 1) * mean * (1 - mean)
    excess = (spread - noise) / (s.n - s.nn / s.n) if s.n * s.n > s.nn else 0.0
    correlation = min(max(excess / (mean * (1 - mean)), 1e-4), 0.999)
    return (1 - correlation) / correlation


def host_reputation(hosts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The share of bad pages of every host, as a beta distribution.

    ``hosts`` has each ``host`` once; ``outcomes`` has ``host`` and ``bad``
    (boolean; NULL rows say nothing). Returns ``host``, ``a`` and ``b`` of the
    posterior. A host without labels has the prior that its registered domain,
    its suffix or all pages give; without any labels there are no rows.
    """
    labelled = outcomes.where("bad IS NOT NULL AND host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("bad").cast("bigint")).alias("bad")
    )
    named = {"domain": _domain(F.col("host")), "suffix": _suffix(F.col("host"))}
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    domains = labelled.withColumns(named).groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    total = suffixes.agg(*sums).first()
    overall = F.lit(total.bad / total.n if total.n else None).cast("double")
    k = [_strength(level) for level in (suffixes, domains, labelled)]

    def drawn(prior: Column, strength: float) -> Column:
        return (F.col("bad") + prior * strength) / (F.col("n") + strength)

    by_suffix = suffixes.select("suffix", drawn(overall, k[0]).alias("of_suffix"))
    by_domain = domains.join(by_suffix, "suffix").select("domain", drawn(F.col("of_suffix"), k[1]).alias("of_domain"))
    known = hosts.withColumns(named).join(labelled, "host", "left").join(by_domain, "domain", "left").join(by_suffix, "suffix", "left")
    prior, n, bad = F.coalesce("of_domain", "of_suffix", overall), F.coalesce("n", F.lit(0)), F.coalesce("bad", F.lit(0))
    return known.where(prior.isNotNull()).select("host", (bad + prior * k[2]).alias("a"), (n - bad + (1 - prior) * k[2]).alias("b"))


def lower_bound(a: Column, b: Column, deviations: float) -> Column:
    """The mean of a beta distribution less some standard deviations, 0 at least."""
    mean = a / (a + b)
    return F.greatest(mean - deviations * F.sqrt(mean * (1 - mean) / (a + b + 1)), F.lit(0.0))


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[tuple[str, str]],
    page_id: str = "page_id",
    url: str = "url",
    most_bad: float = 0.25,
    deviations: float = 1.0,
) -> DataFrame:
    """Allow or block every page by its URL alone.

    ``outcomes`` has the ``url`` and ``bad`` flag of labelled pages. The
    longest rule that fits decides. Otherwise a page is blocked when its
    host's share of bad pages is above ``most_bad`` even at the lower bound.
    A host without labels is judged by its registered domain, or else its
    suffix, or else all pages; URLs without a host are allowed. Returns
    ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``bad_share``.
    """
    host, path = url_parts(pages[url])
    rows = pages.select(pages[page_id].alias("page_id"), host.alias("host"), path.alias("path"))
    labelled = outcomes.select(url_parts(outcomes["url"])[0].alias("host"), "bad").where("host <> ''")
    posterior = host_reputation(rows.where("host <> ''").select("host").distinct(), labelled)
    bounds = posterior.select("host", lower_bound(F.col("a"), F.col("b"), deviations).alias("bad_share"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = F.when(F.col("bad_share") > most_bad, "block").otherwise("allow")
    return rows.join(bounds, "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, judged).alias("verdict"), "bad_share"
    )
