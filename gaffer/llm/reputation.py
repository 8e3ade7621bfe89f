"""Filter pages by rules for their URL and by the reputation of their host.

A host's share of bad pages is shrunk towards that of its registered domain, the
domain's towards its suffix's, and the suffix's towards all pages'.  How strongly
is estimated from the data at each level: the more hosts of a domain differ, the
less one learns from the others.  A host is blocked when even the lower end of
what its share may be is too high, so a few bad pages never condemn a site.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaffer.llm.quality import fit_on_labels, score_documents
from gaffer.llm.staging import staged
from gaffer.session import table_path

# Host and path prefix with the verdict for it; the longest that fits wins.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
# Suffixes of two parts, under which names are registered (co.uk, com.au).
_TWO_PARTS = r"^(.*\.)?([^.]+)\.((?:ac|co|com|edu|gov|net|org)\.[a-z]{2})$"


def with_url_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both are empty without ``://`` or for a null URL."""
    at = F.instr(F.col(f"`{url}`"), "://")
    rest = F.when(at > 0, F.substr(F.col(f"`{url}`"), at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))})


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits a host, or a parent of it, and the start of the path; else null."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        site, start = rule[:rule.index("/")], rule[rule.index("/"):]
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_reputation(outcomes: DataFrame, confidence: float = 1.645) -> DataFrame:
    """Per host the expected share of bad pages and its lower bound, from ``(host, bad)`` rows.

    ``bad`` is 0, 1 or null; a null outcome counts for nothing, but its host gets
    a row.  The result is ``host``, ``pages``, ``expected`` and ``at_least``.
    """
    site = F.regexp_replace("host", r"^.*@|:\d*$", "")
    long = F.regexp_extract(site, _TWO_PARTS, 3)
    suffix = F.when(long != "", long).otherwise(F.substring_index(site, ".", -1))
    domain = F.when(long != "", F.substring_index(site, ".", -3)).otherwise(F.substring_index(site, ".", -2))
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("pages"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = staged(hosts.select(suffix.alias("suffix"), domain.alias("domain"), "host", "pages", "bad"), "hosts")

    pages, bad = hosts.agg(F.sum("pages"), F.sum("bad")).first()
    prior = ((bad or 0) + 0.5) / ((pages or 0) + 1.0)
    known = None
    for depth, name in enumerate(("suffix", "domain", "host")):
        keys = ["suffix", "domain", "host"][:depth + 1]
        level = hosts.groupBy(*keys).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
        if known is None:
            level = level.withColumn("prior", F.lit(prior))
        else:
            # What the level above would expect without this node, whose pages must not count twice.
            others = (F.col("above_a") + F.col("above_bad") - F.col("bad")) / (F.col("above_n") + F.col("above_pages") - F.col("pages"))
            level = level.join(known, keys[:-1]).withColumn("prior", others)
        # Over-dispersion by the method of moments: 0 if nodes differ no more than chance makes them.
        rate, mean = F.col("bad") / F.col("pages"), F.col("prior")
        spread, nodes, total = level.where("pages > 0").agg(
            F.sum(F.col("pages") * (rate - mean) ** 2 / (mean * (1 - mean))), F.count("*"), F.sum("pages")).first()
        over = ((spread or 0) - nodes) / max((total or 0) - nodes, 1)
        strength = 1 / min(max(over, 1e-3), 0.5) - 1
        a, n = mean * strength + F.col("bad"), F.col("pages") + strength
        level = level.withColumns({"expected": a / n, "sd": F.sqrt(a / n * (1 - a / n) / (n + 1))})
        known = level.select(*keys, (mean * strength).alias("above_a"), F.lit(strength).alias("above_n"),
                             F.col("bad").alias("above_bad"), F.col("pages").alias("above_pages"))
    return level.select("host", "pages", "expected", F.greatest(F.lit(0.0), F.col("expected") - confidence * F.col("sd")).alias("at_least"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES, most_bad: float = 0.3,
                key: str = "page_id", url: str = "url") -> DataFrame:
    """Verdict on every page: its rule's, else ``block`` if over ``most_bad`` of the host's pages are surely bad.

    Returns ``key``, ``host``, ``path``, ``rule``, ``verdict`` and the host's
    ``bad_share``.  ``outcomes`` holds ``(url, bad)`` of judged pages; a host
    without any is as good as its domain.
    """
    parts = with_url_parts(pages.select(F.col(f"`{key}`").alias("page"), F.col(f"`{url}`").alias("url")))
    judged = with_url_parts(outcomes).select("host", "bad")
    hosts = judged.unionByName(parts.select("host", F.lit(None).cast("int").alias("bad")))
    known = host_reputation(hosts)
    verdicts = F.create_map(*[F.lit(x) for rule in rules for x in rule])
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("at_least") > most_bad, "block").otherwise("allow")
    return parts.join(known, "host", "left").withColumn("rule", rule).select(
        F.col("page").alias(key), "host", "path", "rule",
        F.coalesce(F.try_element_at(verdicts, F.col("rule")), own).alias("verdict"), F.col("expected").alias("bad_share"))


def paragraphs(html: Column) -> Column:
    """Text of a page's paragraphs, one a line, without markup; null for a null page."""
    inner = F.regexp_extract_all(html, F.lit(r"(?is)<p\b[^>]*>(.*?)(?=</?p\b|</article|</body|$)"), F.lit(1))
    text = F.regexp_replace(F.regexp_replace(F.array_join(inner, "\n"), r"<[^>]*>", " "), r" +", " ")
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on every crawled page, with outcomes from the quality model on the pages' paragraphs."""
    pages = spark.read.parquet(table_path(sf_dir, "pages"))
    docs, labels = (spark.read.parquet(table_path(sf_dir, t)) for t in ("documents", "labels"))
    model = fit_on_labels(docs, labels)
    scored = score_documents(pages.select("url", paragraphs(F.col("html")).alias("text")), model)
    bad = F.when(F.col("text").isNotNull(), (F.col("score") < 0.3).cast("int"))
    return judge_pages(pages, scored.select("url", bad.alias("bad")))
