"""Remove the lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskdesk.llm.common import materialise

MAX_SHARE = 0.05
MIN_PAGES = 5


def _drawn_line(lines: Column, draw: int) -> Column:
    """A line chosen so that altered copies of a page mostly choose the same one.

    Each line gets a number from its hash, and the smallest wins. Longer lines get smaller numbers, so
    two pages agree with a chance of the share of their text that they have in common.
    """
    def number(line: Column) -> Column:
        chance = (F.shiftrightunsigned(F.xxhash64(line, F.lit(draw)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
        return F.struct(-F.log(chance) / F.length(line), F.xxhash64(line).alias("hash"))

    return F.coalesce(F.array_min(F.transform(lines, number))["hash"], F.lit(0).cast("long"))


def _distinct_pages(docs: DataFrame, host_col: str) -> DataFrame:
    """``host``, ``page`` and the hashes of its ``lines``, without pages that are most likely altered copies.

    Each page draws two lines. Of all pages of a host that drew the same one, only the first is kept, and a
    page has to be the first for both. An altered copy that shares four fifths of its text with others stays
    with a chance of one in 25.
    """
    host = F.coalesce(F.concat(F.lit("1"), F.col(f"`{host_col}`").cast("string")), F.lit("0"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    pages = docs.where(F.col("text").isNotNull()).select(
        host.alias("host"), F.xxhash64("text").alias("page"), lines.alias("lines"))
    kept = pages = materialise(pages.select(
        "host", "page", *[_drawn_line(F.col("lines"), d).alias(f"draw{d}") for d in (0, 1)],
        F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line))).alias("lines")), "line_dedup/pages")
    for draw in ("draw0", "draw1"):
        first = pages.groupBy("host", draw).agg(F.min("page").alias("page")).select("host", "page")
        kept = kept.join(first, ["host", "page"], "left_semi")
    return kept.select("host", "page", "lines").dropDuplicates(["host", "page"])


def boilerplate_lines(docs: DataFrame, host_col: str = "source", max_share: float = MAX_SHARE,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """For each ``host``, the hashes of ``lines`` found on more than ``max_share`` of its pages.

    Copies of a page, altered ones too, count about once (see ``_distinct_pages``), so that a page copied
    many times isn't taken for boilerplate. Lines of white space don't count, nor do lines on
    fewer than ``min_pages`` pages. A host can only have 1 / ``max_share`` times as many
    such lines as a page has on average, so its list stays short at any size.
    """
    pages = materialise(_distinct_pages(docs, host_col), "line_dedup/distinct")
    totals = pages.groupBy("host").agg(F.count("*").alias("pages"))
    counted = pages.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= min_pages).join(totals, "host").where(F.col("n") > max_share * F.col("pages")).groupBy(
        F.when(F.col("host") != "0", F.substring("host", 2, 1 << 30)).alias("host")).agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(docs: DataFrame, host_col: str = "source", max_share: float = MAX_SHARE,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``; see ``boilerplate_lines``.

    All rows and columns stay. Added are ``n_lines`` (before) and ``n_dropped``; columns
    that already have these names are replaced. Null stays null with 0 lines, and null is
    a host like any other.
    """
    found = materialise(boilerplate_lines(docs, host_col, max_share, min_pages), "line_dedup/lines")
    own = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    joined = docs.alias("d").join(found.alias("b"), F.col(f"d.`{host_col}`").eqNullSafe(F.col("b.host")), "left")
    text, listed = F.col("d.text"), F.col("b.lines")
    before = F.split(text, "\n")
    after = F.filter(before, lambda x: ~F.coalesce(F.array_contains(listed, F.xxhash64(x)), F.lit(False)))
    rows = joined.select(*[F.col(f"d.`{c}`") for c in own], F.struct(
        text.alias("text"), F.array_join(after, "\n").alias("less"), F.size(before).alias("before"),
        F.size(after).alias("after")).alias("_cut"))
    cut = F.col("_cut.after") < F.col("_cut.before")
    columns = {
        "text": F.when(cut, F.col("_cut.less")).otherwise(F.col("_cut.text")),
        "n_lines": F.when(F.col("_cut.text").isNull(), 0).otherwise(F.col("_cut.before")),
        "n_dropped": F.when(cut, F.col("_cut.before") - F.col("_cut.after")).otherwise(0)}
    order = [*docs.columns, *[c for c in ("n_lines", "n_dropped") if c not in docs.columns]]
    return rows.select(*[columns[c].alias(c) if c in columns else F.col(f"`{c}`") for c in order])
