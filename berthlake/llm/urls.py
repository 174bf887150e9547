"""Judging web addresses by rules, and by path templates learned from the pages already judged."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window, functions as F

from berthlake.operators.components import cut


#: Levels of a template tree; what follows in longer paths counts as part of the last segment.
LEVELS = 4
#: A segment stands for itself if this many pages, and this percentage of those beside it, have it. Others are variable.
FIXED_PAGES, FIXED_PERCENT = 5, 2
#: Sibling branches merge unless their share of blocked pages differs by this many standard errors.
DIFFERENT = 3.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address, both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    part = lambda i: F.coalesce(F.regexp_extract(rest, "^([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null.

    Rules are host, path and verdict. One fits its host and all subdomains if the
    path starts with its own; of equally long ones the last by alphabet wins.
    """
    found = F.lit(None).cast("struct<size: int, rule: string, verdict: string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        rule = F.struct(F.lit(len(rule_host + rule_path)).alias("size"), F.lit(rule_host + rule_path).alias("rule"),
                        F.lit(verdict).alias("verdict"))
        found = F.when(fits, rule).otherwise(found)
    return found


def _branches(paths: DataFrame) -> DataFrame:
    """The name of the branch (``branch``) that each common segment below each node belongs to."""
    children = paths.where("segment is not null").groupBy("node", "segment").agg(
        *[F.sum(c).alias(c) for c in ("pages", "blocked", "allowed")])
    # Fixed segments each hold a share of their node's pages, so a node has few of them, however many paths it has.
    common = (children.join(children.groupBy("node").agg(F.sum("pages").alias("beside")), "node")
              .where((F.col("pages") >= FIXED_PAGES) & (100 * F.col("pages") >= FIXED_PERCENT * F.col("beside"))))
    score = (F.col("blocked") - F.col("allowed")) / (F.col("pages") + 1)
    common = common.withColumn("score", score).withColumn("error", (1 - score * score) / F.col("pages"))
    order = Window.partitionBy("node").orderBy("score", "segment")
    apart = F.col("score") - F.lag("score").over(order) > DIFFERENT * F.sqrt(F.col("error") + F.lag("error").over(order))
    merged = common.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("run", F.sum("apart").over(order))
    run = Window.partitionBy("node", "run")
    return merged.select("node", "segment", F.concat(F.min("segment").over(run), F.when(F.count("segment").over(run) > 1, "+")
                                                     .otherwise("")).alias("branch"))


def path_templates(pages: DataFrame) -> DataFrame:
    """A template for each host and shape of path, and the share of blocked pages among those judged under it.

    ``pages`` has host, path and verdict (``block``, ``allow`` or null: unknown).
    Digits read as ``#``. Then the tree of each host grows from the host down:
    segments that are common below a node keep their name, all others become
    ``*``, and common segments whose pages were blocked alike, within the error
    of such shares, merge into one branch, named after its first segment and ``+``.

    Result: host, shape (the path's segments), template, blocked_share (with one
    page more of either kind, so 0.5 where nothing is known).
    """
    known = lambda verdict: F.sum((F.coalesce("verdict", F.lit("")) == verdict).cast("int"))
    tree = cut(pages.groupBy("host", shape("path").alias("shape")).agg(
        F.count(F.lit(1)).alias("pages"), known("block").alias("blocked"), known("allow").alias("allowed"))
        .withColumn("node", F.col("host")))
    for level in range(LEVELS):
        tree = tree.withColumn("segment", F.get("shape", F.lit(level)))
        name = F.when(F.col("segment").isNull(), "").otherwise(F.concat(F.lit("/"), F.coalesce("branch", F.lit("*"))))
        tree = cut(tree.join(_branches(tree), ["node", "segment"], "left").withColumn("node", F.concat("node", name))
                   .drop("segment", "branch"))
    share = (F.sum("blocked") + 1) / (F.sum("blocked") + F.sum("allowed") + 2)
    return tree.join(tree.groupBy("node").agg(share.alias("blocked_share")), "node").select(
        "host", "shape", F.col("node").alias("template"), "blocked_share")


def shape(path: Column | str) -> Column:
    """Segments of a path with ``#`` for digits; the last one holds all that is deeper."""
    return F.split(F.regexp_replace(F.regexp_replace(path, "^/", ""), "[0-9]+", "#"), "/", LEVELS)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], label: str | None = None, reject: float = 0.9) -> DataFrame:
    """Whether to ``block`` or ``allow`` each page (page_id, url).

    The longest fitting rule decides (``fitting_rule``). Pages without one are
    blocked if their template's share of blocked pages is ``reject`` or more, so
    templates that no judged page has are allowed. Judged are all pages that a
    rule fits or whose column ``label`` says ``block`` or ``allow``.

    Null urls and those without ``://`` have an empty host and path. Repeated
    rows each get a row. Result: page_id, host, path, rule (or null), verdict,
    template and blocked_share; other columns are left out.
    """
    host, path = host_and_path(F.col("url"))
    label = F.col(label) if label else F.lit(None).cast("string")
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), label.alias("label"))
    found = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = judged.withColumn("found", found).select(
        "page_id", "host", "path", "found.rule", F.col("found.verdict").alias("ruled"),
        F.coalesce("found.verdict", "label").alias("verdict"), shape("path").alias("shape"))
    return judged.join(path_templates(judged), ["host", "shape"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", F.when(F.col("blocked_share") >= reject, "block").otherwise("allow"))
        .alias("verdict"), "template", "blocked_share")
