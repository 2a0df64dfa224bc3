"""Judging urls by rules and, where no rule fits, by what the rules say about similar pages of the host.

Pages that a rule decides are the labelled ones. Per host, paths form a tree of segments. Numbers, and
segments that take many different values under one parent, become wildcards. Directories of one depth that
hold the same kinds of pages in shares that differ by no more than chance are merged into a branch, whether
rules decide their pages or not, so that what is known of ``/es/17`` and ``/fr/4`` also tells about ``/de/9``.
A template whose blocked share, smoothed towards its branch, host and all hosts, is high enough is rejected.

Defined cases: a null url or one without ``://`` has an empty host and path; pages are let in if no rule
decides any page of their host, as rules are written for hosts that stand out and don't tell about the others;
an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlake.llm.storage import new_folder, stored


def url_host(url: Column) -> Column:
    """Host after the first ``://``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """From after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule, such as ``example.com/en/``, whose host is the url's host or a parent domain of it
    and whose path starts the url's path; else null."""
    fits = []
    for _, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, slash, start = rule.partition("/")
        of_host = (host == domain) | host.endswith(f".{domain}")
        fits.append(F.when(of_host & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def path_templates(shapes: DataFrame, least_values: int = 20) -> DataFrame:
    """Adds ``template`` to ``shapes`` (host, shape, pages, ...): the path with its variable segments as ``*``.

    A segment is variable if its parent has at least ``least_values`` different children and they hold
    fewer than two pages on average.
    """
    parts = F.split("shape", "/")
    steps = shapes.select("host", "shape", "pages", F.posexplode(parts).alias("depth", "part")).withColumn(
        "parent", F.array_join(F.slice(F.split("shape", "/"), F.lit(1), F.col("depth")), "/")
    )
    parents = (
        steps.groupBy("host", "depth", "parent", "part")
        .agg(F.sum("pages").alias("pages"))
        .groupBy("host", "depth", "parent")
        .agg(((F.count("*") >= least_values) & (F.count("*") * 2 > F.sum("pages"))).alias("variable"))
    )
    part = F.when(F.col("variable"), "*").otherwise(F.col("part"))
    templates = (
        steps.join(parents, ["host", "depth", "parent"])
        .groupBy("host", "shape")
        .agg(F.array_sort(F.collect_list(F.struct("depth", part.alias("part")))).alias("parts"))
        .select("host", "shape", F.array_join(F.col("parts.part"), "/").alias("template"))
    )
    return shapes.join(templates, ["host", "shape"])


def with_directory(templates: DataFrame) -> DataFrame:
    """Adds ``directory``, the template without its last segment, and ``child``, the kind of page in it: whether
    the last segment starts with a number or a word, its file ending, and a slash if it has one at the end."""
    body, page = F.rtrim("template", F.lit("/")), F.rtrim("shape", F.lit("/"))
    name = F.substring_index(page, "/", -1)
    stem = F.substring_index(name, ".", 1)
    kind = F.when(stem.isin("", "0"), stem).otherwise("a")
    ending = F.lower(F.regexp_extract(name, r"\.[A-Za-z0-9]{1,5}\z", 0))
    slash = F.when(F.endswith("shape", F.lit("/")), "/").otherwise("")
    return templates.withColumns(
        {
            "directory": F.left("template", F.length(body) - F.length(F.substring_index(body, "/", -1))),
            "child": F.concat(kind, ending, slash),
        }
    )


def alike(one: Column, other: Column, chance: float) -> Column:
    """Whether two directories (pages, children: pages by kind) have a kind in common and the shares of all kinds
    differ by no more than chance: by Hoeffding's bound, for the probability ``chance`` of a larger difference."""
    bound = math.sqrt(math.log(2 / chance) / 2) * (1 / F.sqrt(one["pages"]) + 1 / F.sqrt(other["pages"]))
    share = lambda d, kind: F.coalesce(F.try_element_at(d["children"], kind), F.lit(0)) / d["pages"]
    ours, theirs = F.map_keys(one["children"]), F.map_keys(other["children"])
    close = F.forall(F.array_union(ours, theirs), lambda kind: F.abs(share(one, kind) - share(other, kind)) <= bound)
    return F.arrays_overlap(ours, theirs) & close


def directory_branches(templates: DataFrame, chance: float = 0.05, at_once: int = 100) -> DataFrame:
    """host, directory, branch, labelled and blocked of every directory of ``templates``.

    From the largest directory of a host and depth to the smallest, one that isn't like any model before it is a
    model too; every directory, labelled or not, belongs to the branch of the largest model that it is like.
    Models are found ``at_once`` directories at a time, until every directory has one. Directories that hold the
    same numbers of the same kinds are like the same models, so only the first of them is compared.
    """
    alike_in = ["host", "depth", "pages", "kinds"]
    directories = (
        templates.groupBy("host", "directory", "child")
        .agg(*(F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")))
        .groupBy("host", "directory", F.size(F.split("directory", "/")).alias("depth"))
        .agg(
            *(F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")),
            F.array_sort(F.collect_list(F.struct("child", "pages"))).alias("kinds"),
        )
    )
    folder = new_folder(templates.sparkSession, "url-branches")
    directories = stored(directories, f"{folder}/directories")
    rest = directories.groupBy(*alike_in).agg(F.min("directory").alias("directory"))
    found: list[DataFrame] = []
    while not found or not rest.isEmpty():
        compared = stored(with_model(rest, chance, at_once), f"{folder}/compared-{len(found)}")
        found.append(compared.where("branch is not null"))
        rest = compared.where("branch is null").drop("branch")
    branches = reduce(DataFrame.unionAll, found).drop("directory")
    return directories.join(branches, alike_in).select("host", "directory", "branch", "labelled", "blocked")


def with_model(directories: DataFrame, chance: float, most: int) -> DataFrame:
    """Adds ``branch``, the largest model that a directory is like, null if none. The models of a host and depth are
    those of its ``most`` largest directories that aren't like a larger one."""
    directory = F.struct("pages", "directory", F.map_from_entries("kinds").alias("children"))
    largest = Window.partitionBy("host", "depth").orderBy(F.desc("pages"), "directory")
    # A map can't be sorted by, so the rank goes first.
    ranked = directories.withColumn("rank", F.row_number().over(largest)).where(F.col("rank") <= most)
    models = ranked.groupBy("host", "depth").agg(
        F.map_from_entries(F.collect_list(F.struct("rank", directory))).alias("by_rank"), F.max("rank").alias("n")
    )
    in_order = F.transform(F.sequence(F.lit(1), F.col("n")), lambda r: F.try_element_at("by_rank", r))
    unlike = F.aggregate(
        in_order,
        F.slice(in_order, 1, 0),
        lambda kept, d: F.when(F.exists(kept, lambda k: alike(k, d, chance)), kept).otherwise(F.concat(kept, F.array(d))),
    )
    models = models.select("host", "depth", unlike.alias("models"))
    first = F.get(F.filter("models", lambda m: alike(m, directory, chance)), F.lit(0))
    return directories.join(models, ["host", "depth"]).select(*directories.columns, first["directory"].alias("branch"))


def template_purity(templates: DataFrame, strength: float = 5.0) -> DataFrame:
    """Smoothed share of blocked pages per host and template of ``templates`` (host, shape, template, pages,
    labelled, blocked), for hosts with labelled pages.

    The share of a template is smoothed towards that of its branch, that towards the host's, and that towards
    the share over all hosts, each as if ``strength`` more pages had been labelled.
    """
    templates = with_directory(templates)
    sums = [F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")]
    smoothed = lambda towards: (F.col("blocked") + strength * towards) / (F.col("labelled") + strength)
    directories = directory_branches(templates)
    overall = templates.agg(F.sum("blocked") / F.nullif(F.sum("labelled"), F.lit(0))).scalar()
    hosts = templates.groupBy("host").agg(*sums).where("labelled > 0")
    hosts = hosts.select("host", smoothed(overall).alias("of_host"))
    branches = directories.groupBy("host", "branch").agg(*sums).join(hosts, "host")
    branches = branches.select("host", "branch", smoothed(F.col("of_host")).alias("of_branch"))
    return (
        templates.groupBy("host", "directory", "template")
        .agg(*sums)
        .join(directories.select("host", "directory", "branch"), ["host", "directory"])
        .join(branches, ["host", "branch"])
        .select("host", "template", smoothed(F.col("of_branch")).alias("purity"))
    )


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], reject_from: float = 0.8) -> DataFrame:
    """page_id, host, path, rule and verdict (``allow`` or ``block``) of every row of ``pages`` (page_id, url).

    ``rules`` are (verdict, rule) pairs. Without a fitting rule, the verdict is that of the path's template.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "rule", fitting_rule(F.col("host"), F.col("path"), rules)
    )
    blocking = [rule for verdict, rule in rules if verdict == "block"]
    urls = urls.withColumns(
        {"blocks": F.col("rule").isin(blocking), "shape": F.regexp_replace("path", "[0-9]+", "0")}
    )
    shapes = urls.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.count("rule").alias("labelled"), F.count_if("blocks").alias("blocked")
    )
    templates = stored(path_templates(shapes), f"{new_folder(pages.sparkSession, 'url-filter')}/templates")
    purity = templates.select("host", "shape", "template").join(template_purity(templates), ["host", "template"])
    blocked = F.coalesce(F.col("blocks"), F.col("purity") >= reject_from, F.lit(False))
    return urls.join(purity, ["host", "shape"], "left").select(
        "page_id", "host", "path", "rule", F.when(blocked, "block").otherwise("allow").alias("verdict")
    )
