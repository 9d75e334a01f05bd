"""Filter pages by the reputation of their host.

Labelled pages say how often a host's pages turned out bad. Few hosts have
many labels, so each estimate leans on the level above it: a host on its
registered domain, a domain on its public suffix, a suffix on all pages. How
strongly is estimated from the data: where the children of a level differ
little, the prior weighs much (an empirical-Bayes beta-binomial model). A
page is blocked when even the lower bound of its host's share of bad pages
is above the limit. Explicit rules for hosts and paths come first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import checkpointed, read_table, sized

# (rule, verdict): host suffix and path prefix; the longest rule that fits wins.
DEFAULT_RULES = (
    ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
    ("net/es/", "block"), ("net/fr/", "block"))

MAX_BAD_SHARE = 0.5
# Standard deviations between the posterior mean and its lower bound (95 %, one-sided).
BOUND_Z = 1.645
PRIOR_RANGE = (2.0, 10_000.0)
# Second-level names under which registries sell domains, as in example.co.uk.
REGISTRY_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")


def url_host(url: str | Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                      F.lit(""))


def url_path(url: str | Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))) \
                 .otherwise(found)
    return found


def registered_domain(host: Column) -> Column:
    """The last two labels, or three below a registry's second-level name."""
    labels = F.split(host, r"\.")
    second = F.get(labels, F.size(labels) - 2)
    three = second.isin(*REGISTRY_LABELS) & (F.length(F.get(labels, F.size(labels) - 1)) == 2)
    return F.when(three, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def _prior_strength(children: DataFrame, parent: str) -> float:
    """Number of pages that a parent's share of bad pages is worth, by moments.

    The variance of the children's shares beyond what sampling explains is
    p (1 - p) / (strength + 1).
    """
    share = F.col("bad") / F.col("labelled")
    row = children.where("labelled > 1").agg(
        F.sum("labelled").alias("n"), F.count(F.lit(1)).alias("k"),
        F.sum(F.col("labelled") * (share - F.col(parent)) ** 2).alias("spread"),
        F.sum(F.col("labelled") * F.col(parent) * (1 - F.col(parent))).alias("chance")).first()
    low, high = PRIOR_RANGE
    if not row["n"] or not row["chance"]:
        return low
    per_page = row["chance"] / row["n"]
    beyond = (row["spread"] - row["k"] * per_page) / row["n"]
    return high if beyond <= 0 else min(high, max(low, per_page / beyond - 1))


def host_reputations(outcomes: DataFrame) -> DataFrame:
    """Posterior of each host's share of bad pages.

    ``outcomes`` has one row per page: ``host`` and ``bad`` (1, 0 or null for
    pages without a label). Counts are summed per host before anything else,
    so a host with most pages costs one row per task.
    """
    hosts = checkpointed(outcomes.groupBy("host").agg(
        F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .withColumn("domain", registered_domain(F.col("host")))
        .withColumn("suffix", F.expr("substr(domain, instr(domain, '.') + 1)")))
    totals = hosts.agg(F.sum("labelled").alias("n"), F.sum("bad").alias("bad")).first()
    overall = (totals["bad"] or 0) / totals["n"] if totals["n"] else 0.0

    def shrunk(level: DataFrame, parent: str, out: str) -> DataFrame:
        strength = F.lit(_prior_strength(level, parent))
        return level.withColumn("_strength", strength).withColumn(
            out, (F.col("bad") + strength * F.col(parent)) / (F.col("labelled") + strength))

    def summed(*keys: str) -> DataFrame:
        return hosts.groupBy(*keys).agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))

    suffixes = shrunk(summed("suffix").withColumn("overall", F.lit(overall)), "overall", "suffix_share")
    domains = shrunk(summed("suffix", "domain").join(
        suffixes.select("suffix", "suffix_share"), "suffix"), "suffix_share", "domain_share")
    rated = shrunk(hosts.join(domains.select("domain", "domain_share"), "domain"),
                   "domain_share", "bad_share")
    weight = F.col("labelled") + F.col("_strength")
    deviation = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (weight + 1))
    return rated.select("host", "labelled", "bad_share",
                        F.greatest(F.lit(0.0), F.col("bad_share") - BOUND_Z * deviation)
                        .alias("bad_share_bound"))


def judge_pages(pages: DataFrame, outcomes: DataFrame,
                rules: Sequence[tuple[str, str]] = DEFAULT_RULES,
                max_bad_share: float = MAX_BAD_SHARE) -> DataFrame:
    """Verdict for every page, one row per input row.

    ``pages`` has page_id and url, ``outcomes`` page_id and ``bad`` (1 or 0);
    repeated outcomes of a page count once, as bad if any says so. A url that
    is null or has no ``://`` has an empty host, which is rated like any
    other. Without outcomes every page that no rule names is allowed.
    """
    known = outcomes.where(F.col("page_id").isNotNull() & F.col("bad").isNotNull()) \
        .groupBy(F.col("page_id").alias("_page")).agg(F.max("bad").alias("bad"))
    placed = pages.select("page_id", url_host(F.col("url")).alias("host"),
                          url_path(F.col("url")).alias("path"))
    ratings = sized(host_reputations(
        placed.join(known, F.col("page_id") == F.col("_page"), "left").select("host", "bad")))
    found = matching_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("bad_share_bound") > max_bad_share, "block").otherwise("allow")
    return (placed.join(ratings.withColumnRenamed("host", "_host"), F.col("host") == F.col("_host"), "left")
            .withColumn("_found", found)
            .select("page_id", "host", "path", F.col("_found.rule").alias("rule"),
                    F.coalesce("_found.verdict", own).alias("verdict"),
                    "labelled", "bad_share", "bad_share_bound"))


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Outcome of each labelled page: bad if its document is toxic or of low quality.

    The number in a page's path is the doc_id of the document it shows.
    """
    doc_id = F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})(?:\D|$)", 1)
    shown = pages.select("page_id", doc_id.alias("doc"))
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    return shown.join(labels.select(F.col("doc_id").cast("string").alias("doc"), bad.alias("bad")), "doc") \
                .select("page_id", "bad")


def page_reputation(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every url of ``pages`` by rules and host reputation."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_pages(pages, page_outcomes(pages, read_table(spark, folder, "labels")))
