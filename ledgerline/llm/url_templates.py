"""Judging URLs by fixed rules and by the templates of their paths.

Rules decide where they fit. For the other URLs each host gets a tree of path
templates. Going down from the host, path segments that are rare among their
parent's pages become a wildcard, so numbered or named pages of one kind share
a template. Branches of a parent that look alike are merged: their pages go on
in the same way, and no labels tell them apart. A template is rejected if the
smoothed share of blocked pages is high.

Labels are the rules' verdicts unless the caller brings others. Rules speak of
few sections only, so a page that none of them names counts as not blocked:
a section is rejected with its ruled siblings only where these are nearly
all there is, and the front page of a blocked section goes with it.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from ledgerline.warehouse import ensure_checkpoint_dir

# Verdict, host and path: a rule fits its host and all subdomains if the path starts with its own.
Rule = tuple[str, str, str]

RULES: tuple[Rule, ...] = (
    ("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"),
)
# A segment stays if it has this share of its parent's pages, and more than one page.
LEAST_SHARE = 0.02
# A page's number or date, with or without an ending, never names a section.
NUMBERED = "^[0-9]+([.][a-z]+)?$"
# How a path goes on below a segment.
KINDS = ("ends", "numbers", "words")
# Pages that stand for even odds before any is seen.
PRIOR_PAGES = 4
BLOCKED_SHARE = 0.8
# With fewer pages, all of them blocked, a template is still allowed; so it needs no finer ones.
LEAST_PAGES = 6


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path; both empty if there is no ``://``."""
    text = F.coalesce(F.col(url).cast("string"), F.lit(""))
    host = F.translate(F.regexp_extract(text, "://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(text, "://[^/?#]*([^?#]*)", 1)


def longest_rule(rules: tuple[Rule, ...], host: str = "host", path: str = "path") -> Column:
    """The longest rule that fits, as a struct of ``rule``, ``verdict`` and ``named`` (segments in its path), or NULL."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string,named:int>")
    for verdict, at, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = F.endswith(F.concat(F.lit("."), F.col(host)), F.lit(f".{at}")) & F.startswith(F.col(path), F.lit(start))
        inner = start.removeprefix("/").removesuffix("/")
        named = len(inner.split("/")) if inner else 0
        chosen = F.when(fits, F.struct(
            F.lit(at + start).alias("rule"), F.lit(verdict).alias("verdict"), F.lit(named).alias("named"))).otherwise(chosen)
    return chosen


def _differ(part: str, size: str, family: WindowSpec) -> Column:
    """Whether a branch's share of ``part`` in ``size`` is more than twice the standard error off its siblings' share."""
    all_parts, all_sizes = F.sum(part).over(family), F.sum(size).over(family)
    others = all_sizes - F.col(size)
    share = F.try_divide(all_parts, all_sizes)
    gap = F.abs(F.try_divide(F.col(part), F.col(size)) - F.try_divide(all_parts - F.col(part), others))
    error = F.sqrt(share * (1 - share) * (F.try_divide(F.lit(1), F.col(size)) + F.try_divide(F.lit(1), others)))
    return F.coalesce(gap > 2 * error, F.lit(False))


def _branches(rows: DataFrame) -> DataFrame:
    """The segments that stay below each template, and the ``branch`` that each belongs to.

    Siblings merge if most of their pages go on in the same way (``next``), in
    like shares, and their labels, where both have some, agree as well.
    """
    children = rows.groupBy("host", "template", "segment").agg(
        F.sum("pages").alias("n"), F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"),
        F.max("ruled").alias("ruled"), F.max("all").alias("all"), *[F.sum(F.when(F.col("next") == k, F.col("pages")).otherwise(0)).alias(k) for k in KINDS])
    kept = children.where((F.col("segment") != "") & (F.col("ruled") | (
        F.col("n") > 1) & (F.col("n") >= LEAST_SHARE * F.col("all")) & ~F.col("segment").rlike(NUMBERED)))
    most = F.greatest(*[F.struct(F.col(k).alias("n"), F.lit(k).alias("kind")) for k in KINDS])
    # At most 1 / LEAST_SHARE segments of a template stay, and those that rules name.
    family = Window.partitionBy("host", "template", "most.kind")
    alike = ~_differ("most_n", "n", family) & ~_differ("blocked", "labelled", family)
    marked = kept.withColumn("most", most).withColumn("most_n", F.col("most.n")).withColumn("alike", alike)
    merged = F.array_sort(F.collect_list(F.when(F.col("alike"), F.col("segment"))).over(family))
    name = F.when(F.col("alike") & (F.size(merged) > 1), F.concat(F.lit("{"), F.array_join(merged, "|"), F.lit("}")))
    return marked.select("host", "template", "segment", F.coalesce(name, "segment").alias("branch"))


def path_templates(paths: DataFrame) -> DataFrame:
    """Adds ``template`` to rows of ``host``, ``path``, ``named``, ``pages``, ``labelled`` and ``blocked`` (numbers of pages).

    The tree grows by one level in each pass, as deep as the paths go on below
    templates that have enough pages to be rejected. The first ``named``
    segments of a path never become a wildcard. A segment repeated in a row
    counts once, as endless links of that kind would never end.
    """
    ensure_checkpoint_dir(paths.sparkSession)
    once = F.regexp_replace(F.concat(F.lit("/"), F.regexp_replace("path", "^/|/$", "")), r"(/[^/]++)(?:\1(?=/|\z))++", "$1")
    growing = paths.withColumn("parts", F.split(F.substring(once, 2, 2**31 - 1), "/")).withColumn("template", F.lit(""))
    done, level = [], 0
    while True:
        following = F.get("parts", F.lit(level + 1))
        kind = F.when(following.isNull(), "ends").when(following.rlike(NUMBERED), "numbers").otherwise("words")
        crowds = growing.groupBy("host", "template").agg(F.sum("pages").alias("all"))
        rows = growing.join(crowds, ["host", "template"]).withColumns({
            "segment": F.coalesce(F.get("parts", F.lit(level)), F.lit("")), "next": kind, "ruled": F.col("named") > level})
        large = F.col("all") >= LEAST_PAGES
        more = F.col("branch").isNotNull() | (F.size("parts") > level + 1)
        grown = rows.join(_branches(rows.where(large)), ["host", "template", "segment"], "left").select(
            *paths.columns, "parts", F.concat("template", F.lit("/"), F.coalesce("branch", F.lit("*"))).alias("template"),
            (large & more).alias("grows")).checkpoint()
        done.append(grown.where("NOT grows").select(*paths.columns, "template"))
        growing = grown.where("grows").drop("grows")
        level += 1
        if growing.isEmpty():
            return reduce(DataFrame.unionByName, done)


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, url_col: str = "url",
               keep: tuple[str, ...] = ("page_id",), label: Column | None = None) -> DataFrame:
    """The ``keep`` columns with ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``blocked_share``.

    ``label`` is ``allow``, ``block`` or NULL for each row of ``pages``; without
    it the rules' verdicts are the labels. Every row gets a verdict: URLs that
    no label speaks against are allowed, NULL ones included.
    """
    host, path = host_and_path(url_col)
    given = F.lit(None).cast("string") if label is None else label
    rows = pages.select(*keep, host.alias("host"), path.alias("path"), given.alias("given")).withColumn("fit", longest_rule(rules))
    known = F.coalesce("given", "fit.verdict")
    paths = rows.groupBy("host", "path").agg(
        F.count("*").alias("pages"), F.coalesce(F.max("fit.named"), F.lit(0)).alias("named"),
        F.count(known).alias("labelled"), F.count_if(known == "block").alias("blocked"))
    templates = path_templates(paths)
    # The caller's labels may be a sample of the pages; the rules' verdicts are not.
    judging = F.sum("pages" if label is None else "labelled")
    shares = templates.groupBy("host", "template").agg(
        ((F.sum("blocked") + PRIOR_PAGES / 2) / (judging + PRIOR_PAGES)).alias("blocked_share"))
    judged = templates.select("host", "path", "template").join(shares, ["host", "template"])
    return rows.join(judged, ["host", "path"], "left").select(
        *keep, "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("blocked_share") >= BLOCKED_SHARE, "block").otherwise("allow")).alias("verdict"),
        "template", "blocked_share")
