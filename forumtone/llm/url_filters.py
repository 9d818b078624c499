"""Allow and block rules for URLs, carried over redirects and canonical links.

A page is judged by the longest rule that fits its own URL.  A page that no
rule fits takes the decision of its aliases: the URLs that redirects and
canonical links connect it to, however long the chain.  One allowed alias
allows the group, otherwise one blocked alias blocks it, otherwise the page is
allowed.

Everything is a DataFrame expression.  Only pages with a redirect or a
canonical link take part in the search for aliases.
"""

from __future__ import annotations

import json
import string
from html.entities import html5
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumtone.llm.components import connected_components

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """``verdict`` for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, all other characters as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment; empty without ``://``."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def first_fit(rules: list[Rule], host: Column, path: Column, value) -> Column:
    """``value(rule)`` of the longest rule that fits, else null.  Of equally long rules, the first in ``rules``."""
    found = F.lit(None).cast("string")
    for rule in reversed(sorted(rules, key=lambda r: -len(r.text))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(value(rule))).otherwise(found)
    return found


def _attribute(tag: Column, name: str) -> Column:
    """The value of an attribute in a start tag; empty without it."""
    value = r"""(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+)"""
    others = rf"(?:[\s/]*+(?!{name}[\s=])[^\s=>/]++(?:\s*+=\s*+{value})?+)*+"  # possessive, so that no tag takes long
    found = F.regexp_extract(tag, rf"(?is)^<\w++{others}[\s/]*+{name}\s*+=\s*+({value})", 1)
    return F.when(found.rlike("""^["']"""), F.substr(found, F.lit(2), F.length(found) - 2)).otherwise(found)


def decode_references(text: Column) -> Column:
    """An attribute's value with its character references replaced by what they stand for.

    Each reference is decoded once, so ``&amp;lt;`` becomes ``&lt;``.
    """
    parts = F.regexp_extract_all(text, F.lit(r"(?s)&#[xX][0-9A-Fa-f]{1,6};?|&#[0-9]{1,7};?|&[A-Za-z][A-Za-z0-9]*+(?:;|(?!=))|[^&]+|&"), F.lit(0))
    names = F.from_json(F.lit(json.dumps(html5)), "map<string, string>")

    def decoded(part: Column) -> Column:
        digits = F.regexp_extract(part, r"^&#[xX]?([0-9A-Fa-f]+)", 1)
        code = F.when(part.rlike("^&#[xX]"), F.conv(digits, 16, 10)).otherwise(digits).cast("int")
        is_character = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        sign = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
        name = F.when(part.startswith("&"), F.try_element_at(names, F.substr(part, F.lit(2))))
        return F.when(part.startswith("&#") & is_character, sign).otherwise(F.coalesce(name, part))

    return F.when(text.contains("&"), F.array_join(F.transform(parts, decoded), "")).otherwise(text)


def link_targets(html: Column) -> Column:
    """Targets of a page's canonical links and refresh redirects, in order."""
    tags = F.regexp_extract_all(html, F.lit(r"""(?i)<(?:link|meta)\b(?:(?:"[^"]*+"|'[^']*+'|[^'">]++)*+|[^>]*+)>"""), F.lit(0))
    canonical = F.transform(
        F.filter(tags, lambda t: t.rlike("(?i)^<link") & _attribute(t, "rel").rlike(r"(?i)(?:^|\s)canonical(?:\s|$)")),
        lambda t: decode_references(_attribute(t, "href")))
    refresh = F.transform(
        F.filter(tags, lambda t: t.rlike("(?i)^<meta") & _attribute(t, "http-equiv").rlike(r"(?i)^\s*refresh\s*$")),
        lambda t: F.regexp_extract(decode_references(_attribute(t, "content")), r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1))
    return F.filter(F.transform(F.concat(canonical, refresh), lambda t: F.trim(t)), lambda t: t != "")


def without_dots(path: Column) -> Column:
    """A path that starts with a slash, with its ``.`` and ``..`` segments resolved."""
    segments = F.split(F.substr(path, F.lit(2)), "/")
    kept = F.aggregate(segments, F.array().cast("array<string>"), lambda found, s: F.when(
        s == "..", F.slice(found, F.lit(1), F.greatest(F.size(found) - 1, F.lit(0)))).when(s == ".", found).otherwise(F.array_append(found, s)))
    folder = F.when(path.rlike(r"/\.\.?$") & (F.size(kept) > 0), F.lit("/")).otherwise(F.lit(""))
    return F.when(path.rlike(r"/\.\.?(?:/|$)"), F.concat(F.lit("/"), F.array_join(kept, "/"), folder)).otherwise(path)


def _absolute(target: Column, url: Column) -> Column:
    """A link target as a full URL, resolved against that of the page."""
    scheme = F.regexp_extract(url, r"(?s)^(.*?):", 1)
    root = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    page = F.regexp_extract(url, r"(?s)^([^?#]*)", 1)
    query = F.regexp_extract(url, r"(?s)^[^#]*?(\?[^#]*)", 1)
    folder = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*((?:[^?#]*/)?)", 1)
    full = (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
            .when(target.startswith("/"), F.concat(root, target))
            .when(target.startswith("?"), F.concat(page, target))
            .when(target.startswith("#"), F.concat(page, query, target))
            .otherwise(F.concat(root, F.when(folder == "", F.lit("/")).otherwise(folder), target)))
    path = url_path(full)
    return F.concat(F.regexp_extract(full, r"(?s)^(.*?://[^/?#]*)", 1), F.when(path == "", path).otherwise(without_dots(path)),
                    F.regexp_extract(full, r"(?s)^[^?#]*(.*)$", 1))


def url_key(url: Column) -> Column:
    """One name for the forms of a URL that differ in scheme, fragment or the case of the host."""
    query = F.regexp_extract(url, r"(?s)^[^#]*?(\?[^#]*)", 1)
    return F.concat(url_host(url), F.when(url_path(url) == "", F.lit("/")).otherwise(url_path(url)), query)


def alias_edges(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(a, b): keys of a page and of each URL that it redirects to or names as canonical."""
    links = pages.where(F.col(html).rlike(r"(?i)\b(?:canonical|refresh)\b") & F.col(url).contains("://")).select(
        F.col(url).alias("from"), F.explode(link_targets(F.col(html))).alias("target"))
    return links.select(url_key(F.col("from")).alias("a"), url_key(_absolute(F.col("target"), F.col("from"))).alias("b"))


def alias_verdicts(edges: DataFrame, rules: list[Rule]) -> DataFrame:
    """(key, alias_verdict) for every URL in ``edges`` whose group of aliases holds a URL that a rule fits."""
    groups = connected_components(edges)
    as_url = F.concat(F.lit("//://"), F.col("node"))
    own = first_fit(rules, url_host(as_url), url_path(as_url), lambda r: r.verdict)
    decided = groups.withColumn("own", own).groupBy("component").agg(F.min("own").alias("alias_verdict"))  # allow < block
    return groups.join(decided.where("alias_verdict IS NOT NULL"), "component").select(
        F.col("node").alias("key"), "alias_verdict")


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict, which replace any of those names.

    ``rules`` is a list for one expression, of some hundred rules at most.  A
    null URL, or one without ``://``, has an empty host and path, fits no rule
    and has no aliases, so it is allowed.  Repeated pages are judged alike.
    """
    edges = alias_edges(pages, url, html)
    judged = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).withColumns({
        "rule": first_fit(rules, F.col("host"), F.col("path"), lambda r: r.text),
        "verdict": first_fit(rules, F.col("host"), F.col("path"), lambda r: r.verdict)})
    aliases = alias_verdicts(edges, rules).select(F.col("key").alias("_alias_key"), F.col("alias_verdict").alias("_alias"))
    return judged.join(aliases, (F.col("_alias_key") == url_key(F.col(url))) & F.col("verdict").isNull(), "left").withColumn(
        "verdict", F.coalesce("verdict", "_alias", F.lit(ALLOW))).drop("_alias_key", "_alias")
