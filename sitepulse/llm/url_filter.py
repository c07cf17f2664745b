"""URL filtering by policy rules and by association rules mined from the URLs those rules judge.

Policy rules name a host and a path prefix. URLs that a policy rule judges are
the labelled data: frequent-pattern mining finds combinations of URL tokens that
go with one verdict, rules below a support or confidence are pruned, and the
rest judge the remaining URLs through an index from token to rules. DataFrame
operations only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.stored import stored
from sitepulse.session import bounded_broadcast

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Marks a basket's verdict among its tokens.
VERDICT = "verdict="


def host(url: Column) -> Column:
    """What stands between the first '://' and '/', '?', '#' or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host up to '?', '#' or the end; empty without '://'."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def policy_rule(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest policy rule that fits columns host and path, and its verdict; null where none fits.

    A rule is (verdict, 'host/path-prefix') and covers the host's subdomains.
    """
    rule = verdict = F.lit(None).cast("string")
    for said, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, _, prefix = text.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith("/" + prefix)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(said)).otherwise(verdict)
    return rule, verdict


def _named(kind: str, values: Column) -> Column:
    """The values that are not empty as tokens of a kind."""
    return F.transform(F.filter(values, lambda v: F.length(v) > 0), lambda v: F.concat(F.lit(kind + "="), v))


def tokens() -> Column:
    """The distinct tokens of a URL: every host label, folder and query name, and what stands at telling places."""
    labels = F.split("host", r"\.")
    folders = F.split("path", "/")
    last = F.element_at(folders, -1)
    query = F.regexp_extract("url", r"(?s)^[^?#]*\?([^#]*)", 1)
    found = {
        "scheme": F.array(F.lower(F.regexp_extract("url", r"^([A-Za-z]+)://", 1))),
        "top": F.array(F.element_at(labels, -1)),
        "first": F.array(F.element_at(labels, 1)),
        "label": labels,
        "folder": F.array(F.when(F.size(folders) > 2, F.get(folders, F.lit(1)))),
        "within": F.slice(folders, 1, F.size(folders) - 1),
        "depth": F.array(F.least(F.size(folders), F.lit(9)).cast("string")),
        "type": F.array(F.lower(F.regexp_extract(last, r"\.([A-Za-z]{1,5})$", 1))),
        "query": F.transform(F.split(query, "[&;]"), lambda q: F.substring_index(q, "=", 1)),
    }
    return F.array_distinct(F.concat(*[_named(k, v) for k, v in found.items()]))


def shared_items(labelled: DataFrame, least: int) -> dict[str, str]:
    """The tokens that at least `least` URLs have, each with the item that stands for it.

    Tokens of exactly the same URLs, such as a host's name and its first label, are one
    item, or mining would find every combination of them. They are told by their number
    of URLs and the sum of these URLs' random marks. A URL with n tokens adds n to the sum
    of all counts, so few tokens are frequent whatever the number of pages.
    """
    marked = labelled.withColumn("mark", F.xxhash64(F.monotonically_increasing_id()).cast("decimal(38,0)"))
    counted = marked.select("mark", F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.sum("mark").alias("marks"))
    same = counted.where(F.col("n") >= least).groupBy("n", "marks").agg(F.sort_array(F.collect_list("token")).alias("tokens")).collect()
    return {token: r.tokens[0] for r in same for token in r.tokens}


def _items(items: dict[str, str]) -> Column:
    """The items of the URL's tokens, in order."""
    if not items:
        return F.array().cast("array<string>")
    named = F.create_map(*[F.lit(x) for pair in items.items() for x in pair])
    known = F.array_intersect("tokens", F.array(*map(F.lit, items)))
    return F.array_sort(F.array_distinct(F.transform(known, lambda t: named[t])))


def mine(labelled: DataFrame, items: dict[str, str], min_support: float, min_confidence: float) -> DataFrame:
    """Association rules from rows of tokens and verdict: tokens (items), verdict, confidence, support.

    Spark's FP-growth finds the combinations of items and verdicts that are frequent.
    """
    baskets = labelled.select(F.concat(_items(items), F.array(F.concat(F.lit(VERDICT), "verdict"))).alias("items"))
    rules = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(baskets).associationRules
    said = F.col("consequent")[0]
    return rules.where(said.startswith(VERDICT)).select(F.col("antecedent").alias("tokens"), F.substring(said, len(VERDICT) + 1, 99).alias("verdict"), "confidence", "support")


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], min_support: float = 0.01, min_confidence: float = 0.8, default: str = "allow"
) -> DataFrame:
    """Judge every URL of `pages` (page_id, url; other columns are ignored).

    Returns page_id, host, path, rule (the policy rule, or null), verdict and
    learned (whether mined rules gave it). Among fitting mined rules the most
    confident wins, then the one with more tokens, then 'block'. URLs that no
    rule fits, null URLs and URLs without '://' get `default`. Repeated rows are
    judged alike; an empty table gives an empty result.
    """
    url = F.col("url")
    parts = pages.select("page_id", F.coalesce(url, F.lit("")).alias("url"), host(url).alias("host"), path(url).alias("path"))
    rule, verdict = policy_rule(rules)
    judged = parts.withColumns({"rule": rule, "verdict": verdict, "tokens": tokens()})
    labelled = stored(judged.where("verdict is not null").select("tokens", "verdict"))
    items = shared_items(labelled, max(1, math.ceil(min_support * labelled.count())))
    mined = stored(mine(labelled, items, min_support, min_confidence))
    index = mined.select(F.explode("tokens").alias("token"), "tokens", "confidence", "verdict")
    known = {r.token for r in index.select("token").distinct().collect()}
    judged = judged.withColumn("seen", _items({token: item for token, item in items.items() if item in known}))
    # Few distinct token sets are left, so rules are matched once per set.
    sets = judged.where("verdict is null").select("seen").distinct()
    matched = (
        sets.select("seen", F.explode("seen").alias("token"))
        .join(index, "token")
        .groupBy("seen", "tokens", "confidence", "verdict")
        .count()
        .where(F.col("count") == F.size("tokens"))
        .groupBy("seen")
        .agg(F.max(F.struct("confidence", F.size("tokens"), "verdict"))["verdict"].alias("mined"))
    )
    return judged.join(bounded_broadcast(stored(matched)), "seen", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", "mined", F.lit(default)).alias("verdict"),
        (F.col("verdict").isNull() & F.col("mined").isNotNull()).alias("learned"),
    )
