"""URL filter: per host a tree of path templates, rejected by the labels of their pages.

Rare path segments become wildcards, frequent ones stay. Each template then has a
share of badly labelled pages, smoothed towards that of the template above it; a branch whose labels
don't differ from its parent's is merged into it. Fixed rules for hosts and paths come before all that.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.llm.rows import settled

DEPTH = 6  # segments told apart; what follows counts as one more, with its slashes
FREQUENT = 5  # pages from which a value at a place in a path has a template of its own
PRIOR = 5.0  # pages' worth of the parent's share in each smoothed share
DIFFERS = 2.0  # standard errors between a branch and its parent from which it stands on its own
REJECT_FROM = 0.5
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains and all paths with a prefix, written ``host/path``."""

    verdict: str
    pattern: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, rest = self.pattern.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)


def address(url: Column) -> tuple[Column, Column]:
    """Host in small letters and path of a URL; both are empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), CAPITALS, SMALL)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def templates(pages: DataFrame) -> DataFrame:
    """Rows (host, path, steps) for all distinct addresses: the path's templates from the host down."""
    parts = F.filter(F.split("path", "/", DEPTH + 2), lambda s: s != "")
    rows = pages.groupBy("host", "path").agg(F.sum("n").alias("n")).withColumn("parts", parts).withColumn(
        "steps", F.array(F.lit("")))
    for level in range(DEPTH + 1):
        here = rows.withColumn("above", F.element_at("steps", -1)).withColumn("part", F.get("parts", F.lit(level)))
        own = here.filter("part is not null").groupBy("host", "above", "part").agg(F.sum("n").alias("n")).filter(
            F.col("n") >= FREQUENT).select("host", "above", "part", F.lit(True).alias("own"))
        step = F.concat("above", F.lit("/"), F.when(F.col("own"), F.col("part")).otherwise(F.lit("*")))
        rows = settled(here.join(own, ["host", "above", "part"], "left").withColumn(
            "steps", F.when(F.col("part").isNull(), F.col("steps")).otherwise(F.concat("steps", F.array(step)))
        ).drop("above", "part", "own"))
    return rows.select("host", "path", "steps")


def judge_templates(addresses: DataFrame, labelled: DataFrame) -> DataFrame:
    """Rows (host, path, bad_share) from counts of labelled pages (host, path, n, bad)."""
    steps = addresses.join(labelled, ["host", "path"], "left")
    totals = labelled.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).select(
        F.coalesce(F.col("bad") / F.col("n"), F.lit(0.0)).alias("overall"))
    counts = steps.filter("n is not null").select("host", F.explode("steps").alias("step"), "n", "bad").groupBy(
        "host", "step").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    chain = addresses.select("host", "path", F.posexplode("steps").alias("level", "step")).join(
        counts, ["host", "step"], "left").groupBy("host", "path").agg(F.sort_array(F.collect_list(F.struct(
            "level", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("bad", F.lit(0)).alias("bad")))).alias("chain"))

    def descend(share: Column, step: Column) -> Column:
        smoothed = (step["bad"] + PRIOR * share) / (step["n"] + PRIOR)
        error = F.sqrt(share * (1 - share) / F.greatest(step["n"], F.lit(1)) + 1e-9)
        own = (step["n"] > 0) & (F.abs(step["bad"] / F.greatest(step["n"], F.lit(1)) - share) > DIFFERS * error)
        return F.when(own, smoothed).otherwise(share)

    return chain.withColumn("overall", totals.scalar()).select(
        "host", "path", F.aggregate("chain", F.col("overall"), descend).alias("bad_share"))


def judge_urls(pages: DataFrame, labels: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict (allow or block), bad_share.

    ``labels`` has (page_id, bad); a page labelled more than once is bad if any label says so. The
    longest fitting rule decides; other pages are blocked from a smoothed share of REJECT_FROM on. Pages without a
    usable URL share one empty address. Null page ids are kept; they have no labels.
    """
    host, path = address(F.col("url"))
    found = pages.select("page_id", host.alias("host"), path.alias("path"))
    bad = labels.groupBy("page_id").agg(F.max(F.col("bad").cast("int")).alias("bad")).filter("bad is not null")
    counted = found.join(bad, "page_id", "left").groupBy("host", "path").agg(
        F.count("*").alias("pages"), F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    tree = templates(counted.select("host", "path", F.col("pages").alias("n")))
    shares = judge_templates(tree, counted.filter("n > 0").select("host", "path", "n", "bad"))

    ordered = sorted(rules, key=lambda r: -len(r.pattern))
    rule = F.coalesce(*[F.when(r.fits(F.col("host"), F.col("path")), r.pattern) for r in ordered], F.lit(None).cast("string"))
    fixed = F.coalesce(*[F.when(F.col("rule") == r.pattern, r.verdict) for r in ordered], F.lit(None).cast("string"))
    own = F.when(F.col("bad_share") >= REJECT_FROM, "block").otherwise("allow")
    return found.join(shares, ["host", "path"], "left").withColumn("rule", rule).select(
        "page_id", "host", "path", "rule", F.coalesce(fixed, own).alias("verdict"), "bad_share")
