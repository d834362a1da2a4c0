"""URL filtering by host reputation.

A host's rate of bad pages is estimated from labelled page outcomes by
empirical Bayes.  Few outcomes say little about a host, so its rate is shrunk
towards that of its registered domain, the domain's towards its public suffix,
and the suffix's towards the whole corpus: each level's posterior mean, worth
``strength`` pages, is the beta prior of the level below.  A host is blocked
when even the lower bound of its posterior lies above the accepted rate.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import cache
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainfeed.storage import cut_lineage


@cache
def known_suffixes() -> tuple[str, ...]:
    """Public suffixes of several labels that registries use, as rules of the Public Suffix List.

    Suffixes that companies offer below their own domains (``github.io``) are not among them.
    """
    lines = files("chainfeed.llm").joinpath("public_suffixes.txt").read_text("utf-8").splitlines()
    return tuple(line for line in lines if not line.startswith("//"))


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z in lower case; empty when there is none."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Path after the host, up to ``?`` or ``#``; empty when there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix_labels(host: Column, suffixes: Iterable[str] | None = None) -> Column:
    """Number of labels in a host's public suffix: those of the longest fitting rule, else 1.

    ``suffixes`` are rules such as ``co.uk``, ``*.ck`` (any label before ``ck``)
    and ``!www.ck`` (an exception from that); by default ``known_suffixes``.
    """
    named, any_before, excepted = defaultdict(list), defaultdict(list), defaultdict(list)
    for rule in known_suffixes() if suffixes is None else suffixes:
        kind = {"*": any_before, "!": excepted}.get(rule[:1], named)
        name = rule.removeprefix("*.").removeprefix("!")
        kind[name.count(".") + 1].append(name)

    def ends_in(labels: int, names: list[str]) -> Column:
        # Parsed as one text, since thousands of single literals take long to build.
        listed = ", ".join("'" + n.replace("\\", "\\\\").replace("'", "\\'") + "'" for n in names)
        return F.call_function("exists", F.array(F.substring_index(host, ".", -labels)), F.expr(f"x -> x IN ({listed})"))

    found = [F.when(ends_in(n, names), n - 1) for n, names in excepted.items()]
    fits = [(n, ends_in(n, names)) for n, names in named.items()]
    fits += [(n + 1, ends_in(n, names)) for n, names in any_before.items()]
    found += [F.when(fit, n) for n, fit in sorted(fits, key=lambda f: -f[0])]
    return F.coalesce(*found, F.lit(1))


def public_suffix(host: Column, suffixes: Iterable[str] | None = None) -> Column:
    return F.call_function("substring_index", host, F.lit("."), -suffix_labels(host, suffixes))


def registered_domain(host: Column, suffixes: Iterable[str] | None = None) -> Column:
    """The public suffix and the label before it."""
    return F.call_function("substring_index", host, F.lit("."), -suffix_labels(host, suffixes) - 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule (its host and path joined) that fits, else null.

    ``rules`` are (prefix, verdict) such as ``("example.com/en/", "block")``.  A
    rule fits its host and every subdomain, for paths that start with its path.
    """
    fits = []
    for rule, _ in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, slash, rest = rule.partition("/")
        own = (host == name) | host.endswith("." + name)
        fits.append(F.when(own & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def host_reputation(outcomes: DataFrame, strength: float = 20.0, z: float = 1.645,
                    suffixes: Iterable[str] | None = None) -> DataFrame:
    """host, bad_rate (posterior mean) and bad_rate_low (lower bound) from labelled outcomes.

    ``outcomes`` has ``host`` and ``bad`` (boolean; null is no outcome).  The
    bound is ``z`` standard deviations below the mean of the beta posterior.
    ``suffixes`` are the public suffixes (see ``suffix_labels``).
    """
    counts = cut_lineage(outcomes.groupBy("host").agg(
        F.count("bad").alias("n"), F.count_if("bad").alias("k"))
        .withColumn("domain", registered_domain(F.col("host"), suffixes))
        .withColumn("suffix", public_suffix(F.col("host"), suffixes)))
    total = counts.agg(((F.sum("k") + 1) / (F.sum("n") + 2)).alias("prior")).first()["prior"]

    def level(name: str, prior: Column) -> Column:
        return (F.col(f"{name}_k") + strength * prior) / (F.col(f"{name}_n") + strength)

    suffixes = counts.groupBy("suffix").agg(F.sum("n").alias("suffix_n"), F.sum("k").alias("suffix_k"))
    suffixes = suffixes.select("suffix", level("suffix", F.lit(total if total is not None else 0.5)).alias("suffix_rate"))
    domains = counts.groupBy("suffix", "domain").agg(F.sum("n").alias("domain_n"), F.sum("k").alias("domain_k"))
    domains = domains.join(suffixes, "suffix").select("domain", level("domain", F.col("suffix_rate")).alias("domain_rate"))
    hosts = counts.join(domains, "domain")
    alpha = F.col("k") + strength * F.col("domain_rate")
    size = F.col("n") + strength
    mean = alpha / size
    spread = F.sqrt(mean * (1 - mean) / (size + 1))
    return hosts.select("host", mean.alias("bad_rate"),
                        F.greatest(mean - z * spread, F.lit(0.0)).alias("bad_rate_low"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str]],
               accepted: float = 0.3, suffixes: Iterable[str] | None = None) -> DataFrame:
    """page_id, host, path, rule, verdict, bad_rate and bad_rate_low of every row of ``pages``.

    The verdict (``allow`` or ``block``) is that of the longest fitting rule,
    else ``block`` when the host's ``bad_rate_low`` exceeds ``accepted``.  Hosts
    without outcomes are judged by their domain and suffix.  Null URLs and those
    without ``://`` have an empty host, judged like any other.  ``suffixes`` are
    the public suffixes (see ``suffix_labels``).
    """
    url = F.col("url")
    split = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    known = outcomes.select("host", "bad").union(
        split.select("host", F.lit(None).cast("boolean")))
    # Written first, so that Spark can split the pages of a very common host.
    reputation = cut_lineage(host_reputation(known, suffixes=suffixes))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    judged = split.join(reputation, "host").withColumn("rule", rule)
    by_rule = F.create_map(*[F.lit(x) for pair in rules for x in pair])[F.col("rule")] if rules else F.lit(None)
    verdict = F.coalesce(by_rule, F.when(F.col("bad_rate_low") > accepted, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"),
                         "bad_rate", "bad_rate_low")


def spam_outcomes(pages: DataFrame) -> DataFrame:
    """Labelled outcomes from the pages themselves: host and whether the page is spam.

    A page is bad when at least one word in ten of its visible text carries a
    run of marks (such as ``%%%`` or ``!!``), and has no outcome without text.
    """
    visible = F.regexp_replace(F.col("html"), r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    words = F.regexp_count(visible, F.lit(r"\S+"))
    marked = F.regexp_count(visible, F.lit(r"[#$%&*!|]{2,}"))
    return pages.select(url_host(F.col("url")).alias("host"),
                        F.when(words > 0, marked >= 0.1 * words).alias("bad"))
