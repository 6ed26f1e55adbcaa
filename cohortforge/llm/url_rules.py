"""Allow and block lists of URLs, matched through hashed expressions.

A rule names a host and the start of a path; it covers the host's subdomains.
Every URL is expanded into the host-suffix and path-prefix expressions that a
rule could have, these are joined to the rules on a short hash prefix, and the
full digests confirm a match.  Both sides may be large: nothing is broadcast
unless Spark finds it small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_BYTES = 4


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL.

    The host runs from the first "://" to the next "/", "?", "#" or the end,
    A-Z in lower case; the path from there to "?", "#" or the end.  Both are
    empty for a null or a text without "://".
    """
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(pages: DataFrame, rules: DataFrame, keep: list[str], default: str = "allow") -> DataFrame:
    """`keep` columns plus host, path, rule and verdict for every row of `pages`.

    `rules` has host, path (with its leading slash) and verdict.  A rule fits
    if the URL's host equals its host or ends in a dot and its host, and the
    URL's path starts with its path.  The longest fitting rule wins, then the
    one with the longer host; of equal rules block wins.  Without one, rule is
    null and verdict is `default`.  Repeated rows are judged alike; kept columns
    with the names of results are replaced.
    """
    listed = rules.filter("host is not null and path is not null and verdict is not null").select(
        F.col("host").alias("rule_host"), F.length("path").alias("path_length"), "verdict",
        F.concat("host", "path").alias("rule"), F.sha2(F.concat_ws("\n", "host", "path"), 256).alias("digest")).distinct()
    # The lengths that hosts of rules have: no more than the longest host has characters.
    lengths = [r.n for r in listed.select(F.length("rule_host").alias("n")).distinct().collect()]
    host, path = url_parts(F.col("url"))
    urls = pages.select(host.alias("host"), path.alias("path")).distinct()
    suffixes = urls.select("host").distinct().select("host", F.explode(F.lit(lengths).cast("array<int>")).alias("host_length")).filter(
        (F.length("host") == F.col("host_length"))
        | (F.expr("substr(host, -host_length - 1, 1)") == ".") & (F.length("host") > F.col("host_length")))
    # A URL is expanded only by the path lengths of rules for its own host.
    shapes = suffixes.withColumn("rule_host", F.expr("right(host, host_length)")).join(
        listed.select("rule_host", "path_length").distinct(), "rule_host")
    expressions = urls.join(shapes, "host").filter(F.length("path") >= F.col("path_length")).select(
        "host", "path", "host_length", F.sha2(F.concat_ws("\n", "rule_host", F.expr("left(path, path_length)")), 256).alias("full"))
    # Rules are found by a short prefix of their digest; the few that share one are told apart by the whole of it.
    short = lambda c: F.unhex(F.substring(c, 1, 2 * PREFIX_BYTES))
    found = listed.groupBy(short("digest").alias("short")).agg(F.collect_list(F.struct("digest", "rule", "verdict")).alias("rules"))
    fitting = expressions.withColumn("short", short("full")).join(found, "short").select(
        "host", "path", "host_length", "full", F.inline("rules")).filter(F.col("full") == F.col("digest"))
    best = fitting.groupBy("host", "path").agg(F.max(F.struct(
        F.length("rule").alias("n"), "host_length", (F.col("verdict") == "block").alias("blocks"),
        "rule", "verdict")).alias("best"))
    results = ["host", "path", "rule", "verdict"]
    kept = [c for c in keep if c not in results]
    return pages.select(*kept, host.alias("host"), path.alias("path")).join(best, ["host", "path"], "left").select(
        *kept, "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
