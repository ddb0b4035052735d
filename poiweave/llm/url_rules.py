"""Allow and block rules for URLs, found through their rarest literal token instead of trying every rule on every URL."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from poiweave.llm.staging import staged

#: Hosts and paths with a verdict of their own; the longest rule that fits wins.
SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Patterns for all other URLs. `^` stands for any character beside letters and digits, or for either end; `*` for any text.
PATTERN_RULES = (
    ("^spam-farm^", "block"),
    ("^ads-track^", "block"),
    ("^cheap-pills^", "block"),
    ("^online-casino^", "block"),
    ("^free-money^", "block"),
    ("^link-exchange^", "block"),
    ("^adult^", "block"),
    ("^xxx^", "block"),
    ("^torrent^download^", "block"),
    ("^wp-login.php^", "block"),
    ("^doubleclick^", "block"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for a null or a text without `://`."""
    parts = "(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url.cast("string"), F.lit(""))
    return F.translate(F.regexp_extract(text, parts, 1), _UPPER, _LOWER), F.regexp_extract(text, parts, 2)


def _site_rule(host: str, path: str, verdict: str) -> tuple:
    """Fits the host and its subdomains, for paths that start with `path`."""
    return f"{host}{path}", verdict, 1, len(host + path), rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}", (
        _tokens(f"^{host}{path}*")
    )


def _pattern_rule(pattern: str, verdict: str) -> tuple:
    parts = {"^": r"(?:^|$|[^a-zA-Z0-9])", "*": r".*"}
    regex = "(?is)" + "".join(parts.get(c) or re.escape(c) for c in pattern)
    return pattern, verdict, 0, len(pattern), regex, _tokens(f"*{pattern}*")


def _tokens(pattern: str) -> list[str]:
    """Runs of letters and digits that every fitting URL holds as whole tokens; "" if the pattern promises none."""
    found = re.findall(r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])", pattern.lower())
    return sorted(set(found)) or [""]


def compile_rules(spark: SparkSession, sites=SITE_RULES, patterns=PATTERN_RULES) -> DataFrame:
    """One row per rule with its regular expression and the literal tokens that every fitting URL has."""
    rows = [_site_rule(*r) for r in sites] + [_pattern_rule(*r) for r in patterns]
    return spark.createDataFrame(
        rows, "rule STRING, verdict STRING, site INT, length INT, regex STRING, tokens ARRAY<STRING>"
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Give every row of `pages` the verdict of the rule that fits its `url` best.

    Site rules go before patterns, longer rules before shorter ones, then by text. Each rule is listed under the one of
    its literal tokens that the fewest URLs hold. A URL's tokens fetch its candidates, and only those run their regular
    expression. Rules without a literal token are candidates for every URL. Equal URLs are judged once.

    Returns the columns of `pages` and `host`, `path`, `rule` (null unless a site rule decided), `verdict` and `fitted`
    (the deciding rule of either kind), which replace input columns of those names. Site rules see host and path, which
    are empty for URLs without `://`; patterns see the whole URL with its query string.
    """
    added = ["host", "path", "rule", "verdict", "fitted"]
    host, path = host_and_path(F.col("url"))
    pages = pages.drop(*added).select("url", F.struct("*").alias("page"), host.alias("host"), path.alias("path"))
    address = F.coalesce(F.col("url").cast("string"), F.lit(""))
    places = pages.select(address.alias("address"), F.concat("host", "path").alias("place")).distinct()
    tokens = places.withColumn(
        "token", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.lower("address"), "[^a-z0-9]+"))))
    )
    listed = rules.withColumn("token", F.explode("tokens"))
    seen = tokens.join(listed.select("token").distinct(), "token", "left_semi").groupBy("token").agg(
        F.count("*").alias("n")
    )
    rarest = Window.partitionBy("rule", "regex").orderBy(F.coalesce("n", F.lit(0)), "token")
    index = staged(
        listed.join(seen, "token", "left").withColumn("turn", F.row_number().over(rarest)).where("turn = 1")
        .select("token", "rule", "verdict", "site", "length", "regex"),
        "url_rules",
    )
    best = F.max_by(F.struct("rule", "verdict", "site"), F.struct("site", "length", "rule"))
    judged = (
        tokens.join(index, "token").where("IF(site = 1, place, address) RLIKE regex")
        .groupBy("address").agg(best.alias("best"))
        .select(F.col("address").alias("at_address"), "best")
    )
    return pages.join(judged, address == F.col("at_address"), "left").select(
        "page.*", "host", "path",
        F.when(F.col("best.site") == 1, F.col("best.rule")).alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        F.col("best.rule").alias("fitted"),
    )
