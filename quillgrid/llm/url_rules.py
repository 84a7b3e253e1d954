"""Judge urls by rules that are looked up by their rarest literal word.

A rule is a pattern over the url's host and path.  Most of its text is literal,
so any url it fits must contain its literal words.  Of these the one that is
rarest among all urls becomes the rule's key.  The words of a url fetch the few
rules filed under them, and only these rules' regular expressions are run.

There are site rules, ``host/path``, which fit a host with all its subdomains
and every path that begins like theirs; the longest one that fits decides.
Where none does, wildcard rules may block: ``*`` stands for any text, ``^`` for
one separator or the end.  All other urls are allowed.

Defined results for odd rows: a url that is null or lacks ``://`` has an empty
host and path, which no rule fits; repeated rows are judged alike.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgrid.operators.materialize import materialize

#: rule, verdict
SITE_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]
#: Addresses that hold no article: adverts, logins, carts, feeds and files
WILDCARD_RULES = [
    "/ads^", "/adserver^", "/banners^", "/doubleclick^", "/login^", "/signin^", "/logout^", "/register^", "/cart^", "/checkout^", "/basket^",
    "/feed/^", "/rss^", "/wp-admin^", "/wp-login^", "/cgi-bin^", "/search^", "/print/^", "/casino^", "/porn*^", "/xxx^",
    "*.jpg^", "*.png^", "*.gif^", "*.zip^", "*.exe^", "*.css^", "*.js^",
]
SEPARATOR = r"[^\p{L}\p{N}]"


def _site_pattern(rule: str) -> str:
    return rf"(?s)^(?:[^/]*\.)?{re.escape(rule)}"


def _wildcard_pattern(rule: str) -> str:
    pieces = {"*": ".*", "^": rf"(?:{SEPARATOR}|$)"}
    return "(?s)" + "".join(pieces.get(c, re.escape(c)) for c in rule)


def _literal_words(rule: str, whole_start: bool) -> list[str]:
    """Words that any fitting url has as words of their own: those with a separator on both sides."""
    words = re.finditer(r"[^\W_]+", rule)
    return [
        m[0] for m in words
        if (m.start() > 0 or whole_start) and m.end() < len(rule) and rule[m.end()] != "*" and rule[max(0, m.start() - 1)] != "*"
    ]


def rule_table(spark: SparkSession, sites: Sequence[tuple[str, str]], wildcards: Sequence[str]) -> DataFrame:
    """``rule, verdict, pattern, site, words``: one row per rule."""
    rows = [(rule, verdict, _site_pattern(rule), True, _literal_words(rule, True)) for rule, verdict in sites]
    rows += [(rule, "block", _wildcard_pattern(rule), False, _literal_words(rule, False)) for rule in wildcards]
    columns = "rule verdict pattern site words".split()
    kind = "array<struct<rule: string, verdict: string, pattern: string, site: boolean, words: array<string>>>"
    structs = [F.struct(*((F.array(*map(F.lit, x)) if c == "words" else F.lit(x)).alias(c) for c, x in zip(columns, row, strict=True))) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs).cast(kind)))


def _words(address: Column) -> Column:
    """The distinct words of an address, and an empty one under which rules without literal words are filed."""
    return F.array_distinct(F.concat(F.array(F.lit("")), F.split(address, SEPARATOR)))


def judge_urls(
    pages: DataFrame, sites: Sequence[tuple[str, str]] = SITE_RULES, wildcards: Sequence[str] = WILDCARD_RULES
) -> DataFrame:
    """``page_id, host, path, rule, verdict, pattern_rule`` for every row of ``pages(page_id, url)``.

    ``rule`` is the site rule that decides, ``pattern_rule`` the wildcard rule
    that blocks where no site rule fits.
    """
    rest = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, "(?s)^([^/?#]*)", 1)
    judged = pages.select(
        "page_id",
        F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
        F.regexp_extract(rest, "(?s)^[^/?#]*([^?#]*)", 1).alias("path"),
    )
    addresses = judged.select("host", "path").distinct().withColumn("address", F.concat("host", "path"))
    entries = materialize(addresses.select("*", F.explode(_words(F.col("address"))).alias("word")), "url_words")

    rules = rule_table(pages.sparkSession, sites, wildcards)
    known = rules.select(F.explode("words").alias("word")).distinct()
    frequency = entries.join(known, "word").groupBy("word").agg(F.count("*").alias("n"))
    rarest = (
        rules.select("rule", "site", F.explode_outer("words").alias("word")).join(frequency, "word", "left")
        .groupBy("rule", "site").agg(F.min_by("word", F.struct(F.coalesce("n", F.lit(0)), "word")).alias("word"))
    )
    filed = materialize(rules.drop("words").join(rarest, ["rule", "site"]).withColumn("word", F.coalesce("word", F.lit(""))), "filed_rules")

    fitting = entries.join(filed, "word").where(F.expr("address rlike pattern"))
    longest = F.struct(F.length("rule"), "rule", "verdict")
    decided = (
        fitting.groupBy("host", "path")
        .agg(F.max(F.when(F.col("site"), longest)).alias("decision"), F.min(F.when(~F.col("site"), F.col("rule"))).alias("pattern_rule"))
        .select("host", "path", "decision.rule", "decision.verdict", "pattern_rule")
    )
    return judged.join(materialize(decided, "decided_urls"), ["host", "path"], "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", F.when(F.col("pattern_rule").isNotNull(), "block"), F.lit("allow")).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("pattern_rule")).alias("pattern_rule"),
    )


def url_verdicts_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge the urls of all ``pages``."""
    return judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet"))
