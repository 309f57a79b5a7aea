"""Judging URLs: a curated list of hosts and paths, and rules mined from what the list decides.

The list judges the URLs it knows. From those, Spark's FP-growth mines which combinations of tokens in
host and path go with a block; rules of enough support and confidence then judge all other URLs, unless
they only restate which URLs the list covers. They are matched by an inverted index from tokens to rules,
once for each set of tokens.
"""

from __future__ import annotations

import re

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.tables import read_table

MIN_SUPPORT, MIN_CONFIDENCE = 0.01, 0.9
BLOCKED = "verdict=block"

#: Each rule is a host, the beginning of a path, and what becomes of URLs under them.
LISTED = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
          ("net", "/es/", "block"), ("net", "/fr/", "block"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: str | Column = "url") -> tuple[Column, Column]:
    """Host (in lower case) and path of a URL; both empty without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def listed_rule(rules, host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does. A rule fits its
    host and all subdomains, if the path begins with the rule's path."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for own, start, verdict in sorted(rules, key=lambda x: (len(x[0]) + len(x[1]), x)):
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(own + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct tokens of a URL: its host and each domain above it, and the words of its path."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(
        F.lit("host="), F.array_join(F.slice(labels, n, F.size(labels)), ".")))
    words = F.transform(F.filter(F.split(F.translate(path, _UPPER, _LOWER), r"[^\p{L}\p{N}]+"), lambda x: (x != "") & ~x.rlike(r"^\d+$")),
                        lambda x: F.concat(F.lit("path="), x))
    return F.array_distinct(F.concat(F.when(host == "", F.array().cast("array<string>")).otherwise(domains), words))


def tells_more(listed, tokens: Column) -> Column:
    """Whether the tokens of a rule tell more than which URLs the list covers.

    Under a host that the list never allows, all judged URLs are blocks, whatever they hold; and the words
    of the list's own paths choose the URLs that it judges. Such tokens count only where they make up a
    whole block rule of the list."""
    words = lambda start: [f"path={x}" for x in re.split(r"[\W_]+", start.lower()) if x and not x.isdigit()]
    allowed = [own for own, _, verdict in listed if verdict == "allow"]
    above = {f"host={own.split('.', n)[n]}" for own in allowed for n in range(own.count(".") + 1)}
    own_words = {x for _, start, _ in listed for x in words(start)}

    def covers(token: Column) -> Column:
        allowable = token.isin(*above)
        for own in allowed:
            allowable = allowable | token.endswith(f".{own}")
        return F.when(token.startswith("host="), ~allowable).otherwise(token.isin(*own_words) | F.lit(not allowed))

    more = ~F.exists(tokens, covers)
    for own, start, verdict in listed:
        if verdict == "block":
            whole = F.array(*map(F.lit, [f"host={own}", *words(start)]))
            more = more | (F.size(F.array_except(whole, tokens)) == 0)
    return more


def mine_rules(judged: DataFrame, listed, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules (tokens, confidence, support) that lead to a block, from URLs (tokens, verdict) judged by ``listed``.

    A rule is left out if it only restates what the list covers, or if one with fewer of its tokens is as sure."""
    baskets = judged.select(F.when(F.col("verdict") == "block", F.array_append("tokens", BLOCKED)).otherwise(
        F.col("tokens")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.filter(F.array_contains("consequent", BLOCKED) & tells_more(listed, F.col("antecedent"))).select(
        F.array_sort("antecedent").alias("tokens"), "confidence", "support")
    wider = rules.select(F.explode("tokens").alias("token"), F.col("tokens").alias("wide"), F.col("confidence").alias("sure"))
    within = rules.withColumn("token", F.explode("tokens")).join(wider, "token").filter(
        (F.size("wide") < F.size("tokens")) & (F.col("sure") >= F.col("confidence")) & (
            F.size(F.array_except("wide", "tokens")) == 0))
    return rules.join(within.select("tokens").distinct(), "tokens", "left_anti")


def blocked_token_sets(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """Those of the token sets (tokens) that hold all tokens of a rule."""
    index = rules.select(F.xxhash64("tokens").alias("rule"), F.size("tokens").alias("needed"), F.explode("tokens").alias("token"))
    # Only tokens of rules count, so most URLs fall into few sets.
    return tokens.select("tokens", F.explode("tokens").alias("token")).join(index, "token").groupBy(
        "tokens", "rule", "needed").count().filter("count = needed").select("tokens").distinct()


def judge_urls(pages: DataFrame, rules=LISTED) -> DataFrame:
    """For each row of ``pages`` (page_id, url): host, path, the listed rule that fits (null if none) and
    the verdict, by that rule or else by the mined ones. A URL without host is allowed unless they block it."""
    host, path = url_parts()
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("listed", listed_rule(rules, F.col("host"), F.col("path"))).withColumn(
        "tokens", url_tokens(F.col("host"), F.col("path")))
    mined = mine_rules(urls.filter("listed is not null").select("tokens", "listed.verdict"), rules)
    known = mined.agg(F.array_distinct(F.flatten(F.collect_list("tokens"))).alias("known"))
    # The tokens of all rules are few: each is in a hundredth of the judged URLs at least.
    urls = urls.crossJoin(F.broadcast(known)).withColumn("tokens", F.array_sort(F.array_intersect("tokens", "known")))
    blocked = blocked_token_sets(urls.filter("listed is null").select("tokens").distinct(), mined)
    return urls.join(blocked.withColumn("mined", F.lit("block")), "tokens", "left").select(
        "page_id", "host", "path", F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", "mined", F.lit("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, base: str) -> DataFrame:
    """Whether the URL of every page is allowed or blocked."""
    return judge_urls(read_table(spark, base, "pages", "page_id", "url"))
