"""URL filter: explicit rules first, then the reputation of the host.

A rule names a host and the start of a path, ``example.com/en/``; it holds for
the host and all its subdomains, and the longest rule that fits decides.

Other pages are judged by their host. Some pages have known outcomes (good or
bad). A host with few of them says little by itself, so its share of bad pages
is drawn towards that of its registered domain, the domain's towards its
suffix, and the suffix's towards all pages. At each level a beta prior stands
for the level above; its weight is estimated from how much the shares really
differ (empirical Bayes). A host is blocked if its share of bad pages exceeds
``MAX_BAD`` even at the lower bound of the posterior.

A URL that is null or has no ``://`` has an empty host and path, and is judged
like the pages of any other host. Repeated rows are judged alike.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mergewatch.llm.texts import stored
from mergewatch.operators.joins import lookup_join

#: A host is blocked if more than this share of its pages is bad, at the lower bound.
MAX_BAD = 0.5
#: Standard deviations from the posterior mean to that bound (one-sided 95 %).
Z = 1.645
#: Suffixes of two labels under which names are registered, where no list of suffixes is given.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "org.au", "org.uk")


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_of(url: str) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str) -> Column:
    """From the end of the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def deciding_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule string, verdict string>")
    for rule in sorted(rules, key=lambda r: (len(str(r)), len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def read_suffixes(spark: SparkSession, path: str) -> DataFrame:
    """Suffix rules from a file in the public suffix list's format, one row per ``tail`` of a host name.

    ``co.uk`` is a suffix itself (``plain``), ``*.ck`` makes every name below ``ck``
    one (``below``), and ``!www.ck`` takes a name out again (``exempt``). Names that
    are not ASCII must be listed as they stand in URLs.
    """
    rule = F.lower(F.regexp_extract("value", r"^\s*(\S*)", 1))
    rules = spark.read.text(path).select(rule.alias("rule")).filter((F.col("rule") != "") & ~F.col("rule").startswith("//"))
    below, exempt = F.col("rule").startswith("*."), F.col("rule").startswith("!")
    return rules.groupBy(F.regexp_replace("rule", r"^(\*\.|!)", "").alias("tail")).agg(
        F.bool_or(~below & ~exempt).alias("plain"), F.bool_or(below).alias("below"), F.bool_or(exempt).alias("exempt")
    )


def _suffix_labels(hosts: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Number of labels in each host's suffix: an exemption decides, else the longest rule, else the last label."""
    size = F.size(F.split("name", r"\."))
    tails = hosts.select("host", "name", size.alias("size"), F.explode(F.sequence(F.lit(1), size)).alias("n")).select(
        "host", "size", "n", _last_labels(F.col("name"), F.col("n")).alias("tail")
    )
    n = F.col("n")
    exempted = F.max(F.when(F.col("exempt"), n - 1))
    longest = F.max(F.when(F.col("below") & (n < F.col("size")), n + 1).when(F.col("plain"), n))
    found = lookup_join(tails, suffixes, ["tail"], "left", spread=["host"])
    return found.groupBy("host").agg(F.coalesce(exempted, longest, F.lit(1)).alias("labels"))


def _last_labels(name: Column, n: Column) -> Column:
    return F.call_function("substring_index", name, F.lit("."), -n)


def with_domains(hosts: DataFrame, suffixes: DataFrame | None = None) -> DataFrame:
    """Adds the registered domain and the suffix of ``host``, by the rules of ``read_suffixes`` if given; a port is left out."""
    named = hosts.withColumn("name", F.regexp_replace("host", r":\d*$", ""))
    if suffixes is None:
        two = F.substring_index("name", ".", -2)
        named = named.withColumn("labels", F.when(two.isin(*TWO_LABEL_SUFFIXES), 2).otherwise(1))
    else:
        named = named.join(_suffix_labels(named, suffixes), "host")
    name, labels = F.col("name"), F.col("labels")
    return named.withColumns({"suffix": _last_labels(name, labels), "domain": _last_labels(name, labels + 1)}).drop("name", "labels")


def reputations(pages: DataFrame, suffixes: DataFrame | None = None) -> DataFrame:
    """For each ``host`` of ``pages`` (host, bad): posterior ``mean`` and ``lower`` bound of its share of bad pages."""
    counts = pages.groupBy("host").agg(F.coalesce(F.sum("bad"), F.lit(0)).alias("y"), F.count("bad").alias("n"))
    hosts = stored(with_domains(counts, suffixes), "host-outcomes")
    total = hosts.agg(F.coalesce(F.sum("y"), F.lit(0)).alias("y"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    suffixes, domains = (
        hosts.groupBy(*keys).agg(F.sum("y").alias("y"), F.sum("n").alias("n")) for keys in (["suffix"], ["suffix", "domain"])
    )
    # Half a bad and half a good page more keep the overall share off 0 and 1.
    found = posterior(suffixes.withColumns({"a": F.lit(total.y + 0.5), "b": F.lit(total.n - total.y + 0.5)}), "suffix")
    found = posterior(domains.join(found, "suffix"), "domain")
    found = posterior(hosts.join(found, "domain"), "host")
    size = F.col("a") + F.col("b")
    mean = F.col("a") / size
    lower = F.greatest(F.lit(0.0), mean - Z * F.sqrt(mean * (1 - mean) / (size + 1)))
    return found.select("host", mean.alias("mean"), lower.alias("lower"))


def posterior(groups: DataFrame, key: str) -> DataFrame:
    """Beta parameters ``a`` (bad) and ``b`` (good) of each group.

    ``groups`` has its counts ``y`` of ``n`` and the parameters of the group above.
    Its own pages are taken out of those first, so that they count once.
    """
    own = F.col("a") - F.col("y"), F.col("b") - (F.col("n") - F.col("y"))
    groups = stored(groups.withColumn("prior", own[0] / (own[0] + own[1])), f"{key}-outcomes")
    weight = prior_weight(groups)
    a, b = F.col("prior") * weight + F.col("y"), (1 - F.col("prior")) * weight + F.col("n") - F.col("y")
    return groups.select(key, a.alias("a"), b.alias("b"))


def prior_weight(groups: DataFrame) -> float:
    """How many pages the level above counts for: from how far the groups' shares vary beyond chance (moments).

    Under a beta-binomial law with correlation ``r``, the squared error of a
    group of ``n`` pages is ``n p (1 - p) (1 + (n - 1) r)`` on average.
    """
    p, n = F.col("prior"), F.col("n")
    binomial = n * p * (1 - p)
    found = groups.agg(
        F.sum((F.col("y") - n * p) ** 2).alias("seen"), F.sum(binomial).alias("chance"), F.sum(binomial * (n - 1)).alias("more")
    ).first()
    r = (found.seen - found.chance) / found.more if found.more else 0.0
    r = min(max(r, 1e-4), 0.5)
    return 1 / r - 1


def judge(
    pages: DataFrame, rules: tuple[Rule, ...] = RULES, max_bad: float = MAX_BAD, suffixes: DataFrame | None = None
) -> DataFrame:
    """Per row of ``pages``: page_id, host, path, deciding rule, verdict, and the host's share of bad pages.

    ``pages`` has ``page_id``, ``url`` and ``bad``: 1 or 0 for a page with a
    known outcome, else null. Without any outcome all hosts are allowed.
    ``suffixes`` are the rules by which names are registered (``read_suffixes``).
    """
    urls = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"), F.col("bad").cast("long").alias("bad"))
    hosts = stored(reputations(urls, suffixes), "host-reputations")
    decided = F.coalesce(F.col("decided.verdict"), F.when(F.col("lower") > max_bad, "block").otherwise("allow"))
    return (
        urls.withColumn("decided", deciding_rule(F.col("host"), F.col("path"), rules))
        .join(hosts, "host")
        .select(
            "page_id",
            "host",
            "path",
            F.col("decided.rule").alias("rule"),
            decided.alias("verdict"),
            F.col("mean").alias("bad_share"),
            F.col("lower").alias("bad_share_lower"),
        )
    )
