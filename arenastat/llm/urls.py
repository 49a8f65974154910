"""Judging URLs by rules, and where none fits, by what is known of similar paths of the same host.

The paths of a host form a tree of templates: segments that vary become wildcards. Templates whose share of blocked
pages is alike are merged into the template above them. Pages are labelled by the rules, and where none fits, by a
classifier that reads their text. A template is rejected if nearly all of its labelled pages are bad, with the share drawn
towards that of the host's pages where there are few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenastat.llm import toxicity
from arenastat.llm.components import written
from arenastat.sources.tables import read_table

# Rules (host and path, verdict). A rule holds for the host and its subdomains and for all paths that begin so.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

# A segment is variable if fewer pages, or a smaller share of those that agree on the segment before, have it in its
# place. So is any with a digit.
LEAST_PAGES, LEAST_SHARE = 5, 0.05
# Templates are alike if their blocked shares differ by fewer standard errors.
ALIKE = 2.0
# So many pages of the share that the host's pages show are added to each template's own.
PRIOR_PAGES = 10.0
# Templates with at least this blocked share are rejected.
REJECTED_FROM = 0.8


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both are empty for a null URL or one without `://`."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as struct (length, rule, verdict), or null."""
    fitting = []
    for rule, verdict in rules:
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fitting.append(F.when(fits, found))
    return F.array_max(F.array(*fitting))


def _segments(path: Column) -> Column:
    """The segments of a path; those with digits become `*`."""
    return F.transform(F.filter(F.split(path, "/"), lambda s: s != ""), lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))


def page_text(html: Column) -> Column:
    """What a page says, without its tags."""
    return F.regexp_replace(html, "<[^<>]*>", " ")


def _templates(forms: DataFrame) -> DataFrame:
    """Add each form's `template`: its segments, with those that vary within the host replaced by wildcards.

    A form adds one row for each of its segments, and all levels of the tree are counted at once, so endless paths, as
    crawler traps make them, cost as much as they are long.
    """
    # Each segment takes the one before it along, so that no row has to carry its whole path.
    places = F.transform(
        "segments", lambda s, i: F.struct(s.alias("segment"), F.when(i > 0, F.get("segments", i - 1)).otherwise("").alias("before"))
    )
    steps = (
        forms.select("host", F.xxhash64("host", "segments").alias("form"), "pages", places.alias("places"))
        .select("host", "form", "pages", F.posexplode("places").alias("level", "place")).select("host", "form", "pages", "level", "place.*")
    )
    counts = steps.groupBy("host", "level", "before", "segment").agg(F.sum("pages").alias("own"))
    nodes = counts.groupBy("host", "level", "before").agg((F.sum("own") * LEAST_SHARE).alias("least"))
    key = ["host", "level", "before"]
    fixed = counts.where(F.col("own") >= LEAST_PAGES).join(nodes, key).where("own >= least").select(*key, "segment", F.lit(True).alias("fixed"))
    named = steps.join(fixed, [*key, "segment"], "left").groupBy("form").agg(
        F.sort_array(F.collect_list(F.struct("level", F.when(F.col("fixed"), F.col("segment")).otherwise("*").alias("name")))).alias("steps")
    )
    path = F.concat(F.lit("/"), F.array_join("steps.name", "/"))
    return forms.withColumn("form", F.xxhash64("host", "segments")).join(named, "form", "left").select(
        *forms.columns, F.coalesce(path, F.lit("")).alias("template")
    )


def path_templates(pages: DataFrame) -> DataFrame:
    """The template tree of pages given as (host, segments, blocked, shown).

    `blocked` is a page's label and `shown` what the page itself shows: 1, 0 or null (not known). Only the latter
    speaks for other paths of the host.

    Returns for each host and form of `segments` its template and the template's smoothed blocked share.
    Works on one row per form, so a host with a large part of all pages adds few rows.
    """
    bad, shown_bad = (F.sum(F.coalesce(c, F.lit(0))) for c in ("blocked", "shown"))
    forms = pages.groupBy("host", "segments").agg(
        F.count("*").alias("pages"), F.count("blocked").alias("known"), bad.alias("bad"),
        F.count("shown").alias("shown"), shown_bad.alias("shown_bad"),
    )
    forms = written(_templates(written(forms, "paths")), "paths")

    sums = [F.sum(c).alias(c) for c in ("known", "bad")]
    templates = forms.groupBy("host", "template").agg(*sums)
    # The template above has the last fixed segment set free.
    templates = templates.withColumn("above", F.regexp_replace("template", r"^(.*)/[^/*]+((?:/\*)*)$", "$1/*$2"))
    pooled = templates.groupBy("host", "above").agg(F.try_divide(F.sum("bad"), F.sum("known")).alias("rate"))
    error = F.sqrt(F.try_divide(F.greatest(F.col("rate") * (1 - F.col("rate")), F.lit(0.01)), F.col("known")))
    alike = F.abs(F.try_divide("bad", "known") - F.col("rate")) <= ALIKE * error
    group = F.when(alike, F.concat(F.lit("like "), "above")).otherwise(F.col("template"))
    merged = written(
        templates.join(pooled, ["host", "above"]).select("host", "template", "known", "bad", group.alias("group")), "templates"
    )
    hosts = forms.groupBy("host").agg(F.coalesce(F.try_divide(F.sum("shown_bad"), F.sum("shown")), F.lit(0.0)).alias("prior"))
    shares = merged.groupBy("host", "group").agg(*sums).join(hosts, "host").select(
        "host", "group", ((F.col("bad") + PRIOR_PAGES * F.col("prior")) / (F.col("known") + PRIOR_PAGES)).alias("blocked_share")
    )
    judged = merged.join(shares, ["host", "group"]).select("host", "template", "blocked_share")
    return forms.join(judged, ["host", "template"]).select("host", "segments", "template", "blocked_share")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], harmful: str | None = None) -> DataFrame:
    """Give each row's URL a verdict, `allow` or `block`: that of the longest fitting rule, else of its template.

    The template trees are labelled by the rules' verdicts, then by the boolean column `harmful` (null: not known), if
    one is named. Adds host, path, rule (null if none fits), verdict
    and template; columns of those names are replaced.
    """
    added = ("host", "path", "rule", "verdict", "template")
    host, path = split_url(F.col("url"))
    split = pages.select(F.struct(*(c for c in pages.columns if c not in added)).alias("row"), host.alias("host"), path.alias("path"))
    ruled = split.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)).withColumn("segments", _segments(F.col("path")))
    shown = (F.col("row")[harmful] if harmful else F.lit(None)).cast("int")
    blocked = F.coalesce((F.col("found.verdict") == "block").cast("int"), shown)
    templates = path_templates(ruled.select("host", "segments", blocked.alias("blocked"), shown.alias("shown")))
    learned = F.when(F.col("blocked_share") >= REJECTED_FROM, "block").otherwise("allow")
    return ruled.join(templates, ["host", "segments"], "left").select(
        "row.*", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", learned).alias("verdict"), "template"
    )


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Judge the URL of every page; returns page_id, host, path, rule, verdict and template.

    Pages that no rule covers are labelled by the toxicity chain, fitted on the folder's labelled documents.
    """
    pages = read_table(spark, tables, "pages").select("page_id", "url", page_text(F.col("html")).alias("text"))
    scored = toxicity.score_by_labels(pages, spark, tables, read_table(spark, tables, "documents"))
    harmful = F.when(F.col("text").isNotNull(), F.col("p_toxic") >= toxicity.REJECTED_FROM)
    labelled = written(scored.select("page_id", "url", harmful.alias("harmful")), "pages")
    return judge_urls(labelled, RULES, "harmful").drop("url", "harmful")
