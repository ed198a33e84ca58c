"""URL filter: explicit rules first, then the reputation of the host.

Labelled pages say how often a host's pages are bad, but most hosts have few of them.
Each host's rate is therefore shrunk towards that of its registered domain, the
domain's towards that of its suffix, and the suffix's towards that of all pages: every
level is a beta-binomial prior for the next, without the pages of the name it is a prior
for, so that no page counts twice.  A host is blocked when even the lower
posterior bound of its rate of bad pages is too high.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclake.llm.common import stored

#: Suffixes of two labels under which names are registered; all others have one label.
LONG_SUFFIXES = (
    *("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.za", "co.in", "co.id", "co.il"),
    *("co.jp", "ne.jp", "or.jp", "ac.jp", "co.kr", "or.kr", "com.cn", "com.hk", "com.tw", "com.sg", "com.my", "co.th"),
    *("com.br", "org.br", "com.ar", "com.mx", "com.co", "com.pe", "com.tr", "com.ua", "com.pl", "com.vn", "com.sa"),
)


@dataclass(frozen=True)
class Rule:
    """``block`` or ``allow`` for a host with its subdomains and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: str) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as a struct, or null; of equally long ones the last given."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def spread() -> Column:
    """Pages that a parent's rate weighs: the beta-binomial strength that explains the children.

    ``bad`` of a child's ``pages`` scatter around ``prior`` more than chance alone allows;
    the surplus gives the correlation of two pages of one child, and that the strength,
    held between 1 and 1000.
    """
    n, p = F.col("pages"), F.col("prior")
    chance = n * p * (1 - p)
    excess = F.sum((F.col("bad") - n * p) ** 2 - chance) / F.nullif(F.sum(chance * (n - 1)), F.lit(0.0))
    kept = F.greatest(F.lit(0.001), F.least(F.lit(0.5), F.coalesce(excess, F.lit(0.5))))
    return ((1 - kept) / kept).alias("strength")


def shrink(children: DataFrame) -> DataFrame:
    """Posterior mean ``rate``, ``weight`` and ``strength`` of each child, given its parent's rate as ``prior``."""
    strength = children.where("pages > 0").agg(spread())  # one row
    weight = F.col("pages") + F.col("strength")
    return children.crossJoin(F.broadcast(strength)).select(
        *children.columns,
        ((F.col("bad") + F.col("strength") * F.col("prior")) / weight).alias("rate"),
        weight.alias("weight"),
        "strength",
    )


def with_prior(children: DataFrame, parents: DataFrame, name: str) -> DataFrame:
    """Adds ``prior``: the rate of the parent called ``name``, without the child's own pages."""
    above = parents.select(name, *[F.col(x).alias(f"parent_{x}") for x in ("bad", "pages", "prior", "strength")])
    others = F.col("parent_bad") - F.col("bad") + F.col("parent_strength") * F.col("parent_prior")
    prior = others / (F.col("parent_pages") - F.col("pages") + F.col("parent_strength"))
    return children.join(above, name).select(*children.columns, prior.alias("prior"))


def host_reputation(pages: DataFrame, long_suffixes: Sequence[str] = LONG_SUFFIXES, bound: float = 1.0) -> DataFrame:
    """``host``, its posterior ``rate`` of bad pages and the lower bound ``surely_bad``.

    ``pages`` has ``host`` and ``bad``: 1 or 0 for labelled pages, null for the others.  Names
    are registered under their last label, or the last two if ``long_suffixes`` has them.
    ``surely_bad`` lies ``bound`` standard deviations below the rate.
    """
    counts = {"bad": F.coalesce(F.sum("bad"), F.lit(0)), "pages": F.count("bad")}
    counts = [c.alias(name) for name, c in counts.items()]
    sums = [F.sum(name).alias(name) for name in ("bad", "pages")]
    hosts = stored(pages.groupBy("host").agg(*counts), "hosts")
    one, two, three = (F.substring_index("host", ".", -labels) for labels in (1, 2, 3))
    long = two.isin(*long_suffixes)
    hosts = hosts.withColumns(
        {"domain": F.when(long, three).otherwise(two), "suffix": F.when(long, two).otherwise(one)}
    )
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    everything = hosts.agg(F.sum("bad").alias("all_bad"), F.sum("pages").alias("all_pages"))  # one row
    others = (F.col("all_bad") - F.col("bad") + 0.5) / (F.col("all_pages") - F.col("pages") + 1)
    suffixes = shrink(suffixes.crossJoin(F.broadcast(everything)).select("suffix", "bad", "pages", others.alias("prior")))
    domains = shrink(with_prior(domains, suffixes, "suffix"))
    rated = shrink(with_prior(hosts, domains, "domain"))
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("weight") + 1))
    return rated.select("host", "rate", (F.col("rate") - bound * deviation).alias("surely_bad"))


def judge(
    pages: DataFrame, rules: Sequence[Rule], limit: float = 0.35, long_suffixes: Sequence[str] = LONG_SUFFIXES
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``bad_rate`` of every page.

    ``pages`` has ``page_id``, ``url`` and ``bad`` (1, 0 or null).  The longest fitting rule
    decides; without one, a page is blocked if its host's rate of bad pages is above
    ``limit`` even at the lower posterior bound.  Pages without a host share the empty
    host, which has no reputation and is allowed.
    """
    split = pages.select("page_id", "bad", host_of("url").alias("host"), path_of("url").alias("path"))
    rated = host_reputation(split.where("host != ''").select("host", "bad"), long_suffixes)
    found = split.join(rated, "host", "left").withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
    blocked = F.coalesce(F.col("surely_bad") > limit, F.lit(False))
    return found.select(
        "page_id",
        "host",
        "path",
        F.col("found.name").alias("rule"),
        F.coalesce("found.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        F.col("rate").alias("bad_rate"),
    )
