"""Filter urls by host reputation, estimated with an empirical-Bayes hierarchy.

Page outcomes, judged by models of labelled texts, are counted for each host. A host with few pages says
little by itself, so its share of bad pages is shrunk towards its registered
domain, the domain's towards its public suffix, and the suffix's towards all
pages. How strongly is learned from the spread between siblings. A host is
blocked when even a cautious lower bound of its share of bad pages is high.
Explicit rules come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.llm.quality import fit_quality_model, score_quality
from churnwatch.llm.tables import store
from churnwatch.llm.toxicity import fit_toxicity_model, score_toxicity
from churnwatch.sources.tables import scan_table

#: (verdict, host and path): a rule fits its host and all subdomains, and paths that begin with its own.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: What isn't text in a page: scripts, styles, comments and tags.
MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
#: Second-level names that belong to the public suffix under a country's domain, as in co.uk.
SECOND_LEVEL = r"(?:(?:co|com|org|net|ac|gov|edu)\.[a-z]{2}|[^.]+)"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a url; both empty for a null or one without `://`."""
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits `host` and `path`, as a struct of verdict and rule; null if none does."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda x: len(x[1])):
        host, slash, path = rule.partition("/")
        fits = (F.concat(F.lit("."), "host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _shrunk(children: DataFrame, parents: DataFrame, on: str) -> DataFrame:
    """Posterior a, b of each child's bad share, with its parent's mean as prior mean.

    The prior's strength comes from the spread of the children around their
    parents beyond what chance explains (method of moments).
    """
    joined = children.join(parents.select(on, (F.col("a") / (F.col("a") + F.col("b"))).alias("mean")), on)
    noise = F.col("mean") * (1 - F.col("mean"))
    moments = joined.agg(
        F.sum(F.pow(F.col("bad") - F.col("n") * F.col("mean"), 2) - F.col("n") * noise).alias("extra"), F.sum(F.col("n") * (F.col("n") - 1) * noise).alias("most")
    ).first()
    alike = (moments["extra"] or 0.0) / moments["most"] if moments["most"] else 0.0
    strength = 1 / min(max(alike, 1e-3), 0.5) - 1
    return joined.withColumn("a", F.col("bad") + F.col("mean") * strength).withColumn("b", F.col("n") - F.col("bad") + (1 - F.col("mean")) * strength).drop("mean")


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Shrunk share of bad pages for each host in `outcomes` (host, bad 0/1; null outcomes don't count).

    Returns host, n, bad, and bad_share_from: the lower end of the posterior's
    90 % interval, by its mean and spread.
    """
    name = F.regexp_replace(F.regexp_replace("host", r"^.*@", ""), r":\d*$", "")
    hosts = outcomes.where("bad is not null").groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("bad").cast("long")).alias("bad"))
    hosts = hosts.withColumn("suffix", F.regexp_extract(name, rf"({SECOND_LEVEL})\.?$", 1)).withColumn("domain", F.regexp_extract(name, rf"((?:[^.]+\.)?{SECOND_LEVEL})\.?$", 1))
    hosts = store(hosts, "host-outcomes")
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    domains = hosts.groupBy("suffix", "domain").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums).withColumn("root", F.lit(0))
    root = suffixes.groupBy("root").agg((F.sum("bad") + 1).alias("a"), (F.sum("n") - F.sum("bad") + 1).alias("b"))
    suffixes = _shrunk(suffixes, root, "root").select("suffix", "a", "b")
    domains = _shrunk(domains, suffixes, "suffix").select("domain", "a", "b")
    posterior = _shrunk(hosts, domains, "domain")
    total = F.col("a") + F.col("b")
    spread = F.sqrt(F.col("a") * F.col("b") / (total * total * (total + 1)))
    return posterior.select("host", "n", "bad", F.greatest(F.lit(0.0), F.col("a") / total - 1.645 * spread).alias("bad_share_from"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, block_from: float = 0.3) -> DataFrame:
    """Add host, path, rule, verdict and bad_share_from to `pages` (with `url`).

    A fitting rule decides; else hosts with bad_share_from >= `block_from` are
    blocked. Hosts without outcomes are allowed.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.drop("host", "path", "rule", "verdict", "bad_share_from").withColumn("host", host).withColumn("path", path)
    judged = pages.join(host_reputation(outcomes).select("host", "bad_share_from"), "host", "left").withColumn("rule", longest_rule(rules))
    own = F.when(F.col("bad_share_from") >= block_from, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce("rule.verdict", own)).withColumn("rule", F.col("rule.rule"))


def page_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame, toxic_from: float = 0.7, poor_to: float = 0.1) -> DataFrame:
    """Outcome of each page in `pages` (url, html): (host, bad).

    Reviewers have judged documents, not pages. So models learn from `labels`
    (doc_id, toxic, quality) of `docs` what toxic and poor texts look like, and
    judge the pages' texts. A page is bad if its toxicity is at least
    `toxic_from`, or its quality at most `poor_to`. A null page is an empty text.
    """
    host, _ = url_parts(F.col("url"))
    texts = pages.select(host.alias("host"), F.regexp_replace("html", MARKUP, " ").alias("text"))
    judged = score_toxicity(texts, fit_toxicity_model(docs, labels), ["host", "text"]).withColumnRenamed("score", "toxicity")
    judged = score_quality(judged, fit_quality_model(docs, labels), ["host", "toxicity"])
    return judged.select("host", ((F.col("toxicity") >= toxic_from) | (F.col("score") <= poor_to)).cast("int").alias("bad"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    pages, docs, labels = (scan_table(spark, data_dir, name) for name in ("pages", "documents", "labels"))
    judged = judge_urls(pages.select("page_id", "url"), page_outcomes(pages, docs, labels))
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad_share_from")
