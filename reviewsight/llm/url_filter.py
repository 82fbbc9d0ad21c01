"""URL filter: rules per host and path, carried over to the aliases of blocked pages.

A page that redirects to another, or names another as its canonical address,
is an alias of it.  All addresses connected by such links form one group, and
a block of one address reaches every member that no rule judges itself.  An
explicit allow rule therefore always protects the addresses it fits.

Only built-in DataFrame functions run here.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewsight.llm.components import connected_components

#: ``(verdict, host, path)``: a rule fits its host and all subdomains, for paths that start with its own.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

CANONICAL = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REDIRECT = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*?\burl\s*=\s*[\"']?([^\"'\s>]+)"
AMPERSAND = r"(?i)&(?:amp|#0*38|#x0*26);"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """The longest rule that fits as ``struct<rule, verdict>``, or null."""
    longest_first = sorted(rules, key=lambda r: len(r[1] + r[2]), reverse=True)

    def fits(rule: tuple) -> Column:
        return F.concat(F.lit("."), host).endswith("." + rule[1]) & path.startswith(rule[2])

    return F.coalesce(
        *[F.when(fits(r), F.struct(F.lit(r[1] + r[2]).alias("rule"), F.lit(r[0]).alias("verdict"))) for r in longest_first]
    )


def address(url: Column) -> Column:
    """A URL without its fragment and with the host in lower case, by which aliases are matched."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(url.contains("://"), F.concat(url_host(url), F.when(rest == "", "/").otherwise(rest)))


def absolute(link: Column, url: Column) -> Column:
    """``link`` as found on the page at ``url``, made absolute."""
    site = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    folder = F.when(folder.endswith("/"), folder).otherwise(F.concat(folder, F.lit("/")))
    return (
        F.when(link == "", None)
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(site, link))
        .otherwise(F.concat(folder, link))
    )


def alias_links(pages: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` between addresses joined by a redirect or a canonical link."""
    links = [
        pages.where(F.lower("html").contains(word)).select(
            address(F.col("url")).alias("a"),
            address(absolute(F.regexp_replace(F.regexp_extract("html", pattern, 1), AMPERSAND, "&"), F.col("url"))).alias("b"),
        )
        for word, pattern in (("canonical", CANONICAL), ("refresh", REDIRECT))
    ]
    return reduce(DataFrame.union, links).where("a is not null and b is not null and a != b")


def filter_urls(pages: DataFrame, rules: tuple = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of each page.

    Null URLs and URLs without ``://`` have an empty host and path; like all
    other addresses without a rule they are allowed unless an alias is blocked.
    """
    groups = connected_components(alias_links(pages))
    node_url = F.concat(F.lit("http://"), F.col("node"))
    blocked = (
        groups.withColumn("found", matching_rule(url_host(node_url), url_path(node_url), rules))
        .where(F.col("found.verdict") == "block")
        .select("component")
        .distinct()
    )
    reached = groups.join(blocked, "component").select(F.col("node").alias("alias"), F.lit("block").alias("reached"))
    return (
        pages.select("page_id", "url")
        .withColumn("host", url_host(F.col("url")))
        .withColumn("path", url_path(F.col("url")))
        .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
        .withColumn("alias", address(F.col("url")))
        .join(reached, "alias", "left")
        .select(
            "page_id",
            "host",
            "path",
            F.col("found.rule").alias("rule"),
            F.coalesce("found.verdict", "reached", F.lit("allow")).alias("verdict"),
        )
    )
