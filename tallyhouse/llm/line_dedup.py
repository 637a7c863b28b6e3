"""Removing lines that a web site repeats on many of its pages: menus, notices
and footers.

A line's share is the number of the site's pages that hold it over the number
of all pages of that site. A line whose share exceeds the limit is
boilerplate there, and stays on other sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import stored

#: Elements whose content is never text of the page.
UNSEEN = r"(?is)<(script|style|noscript|template)\b.*?</\1\s*>|<!--.*?-->|<!doctype[^>]*>"
#: Tags that begin or end a line.
BREAKS = (r"(?i)</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|head|header|hr|html"
          r"|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>")
#: Named entities that stand for characters of markup, and the space.
ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&nbsp;": " ", "&amp;": "&"}


def html_lines(html: Column) -> Column:
    """The lines of text that a page shows, trimmed, without empty ones."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), UNSEEN, "\n")
    text = F.regexp_replace(F.regexp_replace(text, BREAKS, "\n"), r"<[a-zA-Z/][^>]*>", "")
    for name, character in ENTITIES.items():
        text = F.replace(text, F.lit(name), F.lit(character))
    return F.filter(F.transform(F.split(text, "[\r\n]+"), lambda line: F.trim(line)), lambda line: line != "")


def host(url: Column) -> Column:
    """The host of a URL in lower case, empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def drop_site_boilerplate(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                          max_share: float = 0.3, min_pages: int = 2) -> DataFrame:
    """One row per input row: ``id_col``, ``host``, ``text`` (the lines that
    stay, joined by line ends), ``lines`` and ``dropped_lines``.

    A line is dropped if over ``max_share`` of its host's pages hold it and at
    least ``min_pages`` do, as a line on a single page is not repeated. A line
    counts once for each id and host however often a page repeats it. Pages
    without a host form one site. A NULL or empty page has an empty text.
    Rows that repeat an id count once, and each gets its result. Lines are
    compared by a 64-bit hash within their host. Other columns are not read.
    """
    page = pages.select(F.col(id_col).alias("id"), host(F.col(url_col)).alias("host"), html_lines(F.col(html_col)).alias("lines"))
    page = stored(page, "page-lines")  # so that pages are parsed once
    hashed = page.select("id", "host", F.transform("lines", lambda line: F.xxhash64(line)).alias("marks"))
    totals = hashed.groupBy("host").agg(F.count_distinct(F.struct("id")).alias("pages"))
    marks = hashed.select("id", "host", F.explode("marks").alias("mark")).distinct()
    holders = marks.groupBy("host", "mark").agg(F.count("*").alias("holders")).where(F.col("holders") >= min_pages)
    boilerplate = holders.join(totals, "host").where(F.col("holders") > max_share * F.col("pages")).select("host", "mark")
    found = (marks.join(boilerplate, ["host", "mark"]).groupBy(F.col("id").alias("on"), F.col("host").alias("at"))
             .agg(F.collect_list("mark").alias("repeated")))
    repeated = F.coalesce("repeated", F.array().cast("array<bigint>"))
    stay = F.filter("lines", lambda line: ~F.array_contains(repeated, F.xxhash64(line)))
    return (page.join(found, F.col("id").eqNullSafe(F.col("on")) & (F.col("host") == F.col("at")), "left")
            .withColumn("stay", stay)
            .select(F.col("id").alias(id_col), "host", F.array_join("stay", "\n").alias("text"),
                    F.size("lines").alias("lines"), (F.size("lines") - F.size("stay")).alias("dropped_lines")))
