"""Filtering URLs by hand-kept rules and by the learned reputation of their hosts, with built-in functions only.

A host's share of bad pages is taken to be drawn from a beta distribution around that of its registered
domain, the domain's around that of its suffix, and the suffix's around that of all pages. How tight each
of these priors is comes from the data. So a host with three labelled pages is judged mostly by its
neighbours, and one with three thousand by itself.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.columns import let
from shelfstream.llm.quality import assess_quality
from shelfstream.operators.skew import salted_join
from shelfstream.scratch import materialize, release_scratch_tables

# Common public suffixes of more than one label. Any other host's suffix is its last label.
MULTI_LABEL_SUFFIXES = (
    "co.uk",
    "org.uk",
    "ac.uk",
    "gov.uk",
    "com.au",
    "co.nz",
    "co.jp",
    "co.in",
    "com.br",
    "com.cn",
)

# Words that mark gambling, pharmacy and pornography spam.
SPAM_WORDS = (
    "casino",
    "poker",
    "jackpot",
    "betting",
    "bets",
    "viagra",
    "cialis",
    "pills",
    "porn",
    "xxx",
    "escort",
)

_LEVELS = ("web", "suffix", "domain", "host")
# The weight of a prior, in pages: where the data cannot tell, and at the least and the most.
_USUAL_STRENGTH = 10.0
_LEAST_STRENGTH = 1.0
_MOST_STRENGTH = 1000.0


@dataclass(frozen=True)
class UrlRule:
    """The `verdict` for the URLs on `host` and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""


def extract_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, with A-Z lower-cased; empty if there is no `://`."""
    return F.translate(
        _url_part(url, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )


def extract_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`."""
    return _url_part(url, 2)


def label_pages(pages: DataFrame, spam_words: Sequence[str] = SPAM_WORDS) -> DataFrame:
    """`pages` with the outcome `bad`, for a crawl that nobody has labelled by hand.

    A page is bad if the visible text of its `html` fails the quality rules or holds a spam word, and has no
    outcome if `html` is null.
    """
    text = F.regexp_replace(
        "html",
        r"(?is)<(head|script|style)\b.*?(</\1>|\z)|<!--.*?(-->|\z)|<[^<>]*>|&#?\w+;",
        " ",
    )
    spam = rf"(?i)\b({'|'.join(map(re.escape, spam_words)) or '(?!)'})\b"
    bad = let(text, lambda visible: visible.rlike(spam) | ~assess_quality(visible).kept)
    return pages.withColumn("bad", F.when(F.isnotnull("html"), bad))


def host_reputations(
    pages: DataFrame,
    z: float = 1.645,
    long_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """`(host, domain, suffix, n_labelled, n_bad, bad_rate, bad_rate_low)` for every host in pages `(url, bad)`.

    `bad_rate` is the posterior mean, and `bad_rate_low` lies `z` standard deviations below it. A null `bad`
    is no outcome; a host without any has the rate of its domain.
    """
    hosts = materialize(
        pages.groupBy(extract_host(F.col("url")).alias("host"))
        .agg(F.count("bad").alias("n"), F.count_if("bad").alias("n_bad"))
        .withColumns(_host_ancestors(F.col("host"), long_suffixes))
    )
    # Upwards, a child counts for no more pages than its prior is worth, so that no giant speaks for its siblings.
    counts, strengths = {"host": hosts}, {}
    for depth in range(len(_LEVELS) - 1, 0, -1):
        child, parent = _LEVELS[depth], _LEVELS[depth - 1]
        strengths[child] = _prior_strength(counts[child], parent)
        worth = (strengths[child] + 1) / (F.col("n") + strengths[child])
        totals = (F.sum(worth * F.col(name)).alias(name) for name in ("n", "n_bad"))
        counts[parent] = materialize(
            counts[child].groupBy(*_LEVELS[:depth]).agg(*totals)
        )

    rated = counts["web"].selectExpr("web", "(n_bad + 0.5) / (n + 1) AS bad_rate")
    for parent, child in zip(_LEVELS, _LEVELS[1:]):
        rated = salted_join(
            counts[child],
            materialize(rated.selectExpr(parent, "bad_rate AS prior")),
            [parent],
        )
        strength = strengths[child]
        rated = rated.withColumn(
            "bad_rate",
            (F.col("n_bad") + strength * F.col("prior")) / (F.col("n") + strength),
        )
    deviation = f"sqrt(bad_rate * (1 - bad_rate) / (n + {strengths['host']}D + 1))"
    low = f"greatest(0, bad_rate - {z}D * {deviation}) AS bad_rate_low"
    reputations = materialize(
        rated.selectExpr(
            "host", "domain", "suffix", "n AS n_labelled", "n_bad", "bad_rate", low
        )
    )
    release_scratch_tables(*counts.values())
    return reputations


def classify_urls(
    pages: DataFrame,
    reputations: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
) -> DataFrame:
    """`pages` with `host`, `path`, the `rule` that fits their `url`, the host's rates, and a `verdict`.

    The longest rule decides, and of equally long ones the first. Without one, a URL is blocked if even
    `bad_rate_low` is above `max_bad_rate`; a host that `reputations` lacks is allowed. A null URL has an
    empty host and path. No URL is cut. Repeated rows stay repeated, an empty table stays empty, and the
    new columns replace any of the same name.
    """
    located = pages.drop("bad_rate", "bad_rate_low").withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )
    rated = salted_join(
        located, reputations.select("host", "bad_rate", "bad_rate_low"), ["host"]
    )
    ruled = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    learned = F.when(F.col("bad_rate_low") > max_bad_rate, "block").otherwise("allow")
    ruling = F.coalesce(*ruled, F.array(F.lit(None), learned))
    return rated.withColumns({"rule": ruling[0], "verdict": ruling[1]})


def _url_part(url: Column, number: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", number)


def _host_ancestors(host: Column, long_suffixes: Sequence[str]) -> dict[str, Column]:
    """The levels above a host, without its user, port and final dot. An IP address is its own domain."""
    name = F.regexp_replace(host, r"(?s)^.*@|\.?(:\d*)?\z", "")
    suffix = f"(?:{'|'.join([*map(re.escape, long_suffixes), '[^.]*'])})"
    is_address = name.rlike(r"^([\d.]+\z|\[)")
    domain = F.when(is_address, name).otherwise(
        F.regexp_extract(name, rf"(?<![^.])([^.]*\.)?{suffix}\z", 0)
    )
    top = F.when(domain.rlike(r"^([\d.]+\z|\[)"), "").otherwise(
        F.regexp_extract(domain, rf"(?<![^.]){suffix}\z", 0)
    )
    return {"domain": domain, "suffix": top, "web": F.lit("")}


def _prior_strength(children: DataFrame, parent: str) -> float:
    """The beta prior's weight in pages, by moments: how much more siblings differ than chance would make them."""
    families = (
        children.filter("n > 0")
        .groupBy(parent)
        .agg(
            F.expr("count(*) - 1 AS freedom"),
            F.expr("sum(n_bad) / sum(n) AS rate"),
            F.expr("sum(pow(n_bad, 2) / n) - pow(sum(n_bad), 2) / sum(n) AS scatter"),
            F.expr("sum(n) - sum(pow(n, 2)) / sum(n) AS spread"),
        )
    )
    excess, most = families.selectExpr(
        "sum(scatter - rate * (1 - rate) * freedom)",
        "sum(rate * (1 - rate) * (spread - freedom))",
    ).first()
    if (most or 0) < 1:
        return _USUAL_STRENGTH
    correlation = max(excess / most, 1 / (_MOST_STRENGTH + 1))
    return round(max(1 / correlation - 1, _LEAST_STRENGTH), 6)
