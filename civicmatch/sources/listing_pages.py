"""Register listing pages: organisation entries and pager links, extracted with
native regex functions over a (page_id, url, html, fetched_at) table.

A page is split into one piece per <h3> heading (zero-width split before each
heading); a piece runs to the next heading, the next entry or the end of the
main content, which is exactly the heading's entry block.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicmatch.operators.records import keep_latest

DETAIL_PATH = "/org/detail.cfm"
# Registration number: letters (with umlauts and ß), '_' and digits, as a word.
REGISTRATION_RE = "(?iU)\\b[a-zäöüß]+_[0-9]+\\b"
DATE_RE = "(?U)\\b\\d{2}\\.\\d{2}\\.\\d{4}\\b"


@F.pandas_udf(T.StringType())
def html_unescape(values: pd.Series) -> pd.Series:
    """Decode HTML character references (&amp;, &middot;, &#228; ...)."""
    return values.map(html.unescape, na_action="ignore")


def strip_tags(c: Column) -> Column:
    return F.regexp_replace(c, "<[^>]*>", " ")


def absolute_url(href: Column, base: Column) -> Column:
    """href resolved against the page url (absolute, //host, /path, relative)."""
    origin = F.regexp_extract(base, "^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)
    scheme = F.regexp_extract(base, "^([A-Za-z][A-Za-z0-9+.-]*):", 1)
    folder = F.regexp_extract(base, "^([^?#]*/)", 1)
    return (F.when(href.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), href)
            .when(href.startswith("//"), F.concat(scheme, F.lit(":"), href))
            .when(href.startswith("/"), F.concat(origin, href))
            .when(href.startswith("?"), F.concat(F.regexp_extract(base, "^([^?#]*)", 1), href))
            .otherwise(F.concat(folder, href)))


def latest_pages(pages: DataFrame) -> DataFrame:
    """Only the latest fetch of each url (tie: larger page_id)."""
    return keep_latest(pages, ["url"], [F.desc("fetched_at"), F.desc("page_id")])


def page_records(pages: DataFrame) -> DataFrame:
    """Organisation entries of the latest fetch of every listing page."""
    latest = latest_pages(pages).select(
        "page_id", "url", "html", "fetched_at",
        F.try_parse_url("url", F.lit("QUERY"), F.lit("seite")).try_cast("int").alias("source_page"))
    pieces = latest.select(
        "page_id", "url", "source_page", "fetched_at",
        F.posexplode(F.split("html", "(?i)(?=<h3\\b)")).alias("pos", "piece"))
    heading_re = '(?is)^<h3\\b[^>]*\\bclass\\s*=\\s*"[^"]*\\btitle\\b[^"]*"[^>]*>(.*?)</h3>'
    heads = pieces.select(
        "*", F.regexp_extract("piece", heading_re, 1).alias("heading"),
    ).where(F.col("heading") != "")
    link_re = '(?is)<a\\b[^>]*?\\bhref\\s*=\\s*"([^"]*)"[^>]*>(.*?)</a>'
    block_end = '(?is)(</main>|<div\\s+class\\s*=\\s*"[^"]*\\bentry\\b|<div\\s+class\\s*=\\s*"pager").*$'
    links = heads.select(
        "*",
        F.regexp_extract("heading", link_re, 1).alias("href_raw"),
        F.regexp_extract("heading", link_re, 2).alias("link_html"),
        F.regexp_replace("piece", block_end, "").alias("block"),
    ).where(F.col("href_raw") != "")
    decoded = links.select(
        "*",
        absolute_url(html_unescape(F.col("href_raw")), F.col("url")).alias("detail_url"),
    ).select(
        "*",
        F.try_parse_url("detail_url", F.lit("PATH")).alias("path"),
        F.try_parse_url("detail_url", F.lit("QUERY"), F.lit("id")).alias("detail_id"),
    ).where((F.col("path") == DETAIL_PATH) & F.coalesce(F.col("detail_id") != "", F.lit(False)))
    w = Window.partitionBy("page_id", "detail_id").orderBy("pos")
    first = decoded.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    text = F.regexp_replace(html_unescape(strip_tags(F.col("block"))), "(?U)\\s+", " ")
    name = F.trim(F.regexp_replace(html_unescape(strip_tags(F.col("link_html"))), "(?U)\\s+", " "))
    return first.select(
        "page_id", "source_page", F.col("detail_id").alias("transparenz_detail_id"),
        name.alias("name"),
        F.lower(F.nullif(F.regexp_extract(text, "(" + REGISTRATION_RE + ")", 1), F.lit(""))).alias("empfaengerid"),
        F.nullif(F.regexp_extract(text, "(" + DATE_RE + ")", 1), F.lit("")).alias("letzte_datenaktualisierung"),
        "detail_url", "fetched_at",
    )


def last_page(pages: DataFrame) -> DataFrame:
    """One row (last_page, pages_seen): the largest integer seite parameter of
    any link; evaluating it fails when no link carries one."""
    hrefs = pages.select(F.explode(F.regexp_extract_all("html", F.lit('(?i)href\\s*=\\s*"([^"]*)"'), 1)).alias("h"))
    seite = hrefs.select(F.try_parse_url(html_unescape(F.col("h")), F.lit("QUERY"), F.lit("seite"))
                         .try_cast("int").alias("seite"))
    top = seite.agg(F.max("seite").alias("last_page"))
    seen = pages.agg(F.count_distinct("url").alias("pages_seen"))
    return top.crossJoin(seen).select(
        F.when(F.col("last_page").isNull(),
               F.raise_error(F.lit("Could not determine the number of listing pages")))
        .otherwise(F.col("last_page")).cast("int").alias("last_page"),
        "pages_seen")
