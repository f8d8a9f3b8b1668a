"""Allow and block rules for web pages, carried over to pages that are the same.

A page that redirects to another, or names another as its canonical address,
is an alias of it. Connected components over those links bring together every
address of a page. An address without a rule of its own is blocked if an alias
is blocked, unless some alias is allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskstat.llm.text import ascii_lower
from deskstat.operators.graph import connected_components
from deskstat.session import cut_lineage


@dataclass(frozen=True)
class Rule:
    """A decision for a host with its subdomains, and paths that start with ``path``."""

    allow: bool
    host: str
    path: str = "/"


# Query parameters that only say where a visitor came from.
_TRACKING = r"(?:(?<=[?&])(?:utm_[a-z]+|ref|gclid|fbclid)=[^&]*&?)"


def _rest(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3))


def host_of(url: Column) -> Column:
    """From the first :// to the next /, ? or #, with A-Z lower-cased; empty without ://."""
    return F.coalesce(ascii_lower(F.regexp_extract(_rest(url), r"^[^/?#]*", 0)), F.lit(""))


def path_of(url: Column) -> Column:
    """From the host to the next ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of its ``rule`` text and ``allow``; an allowing one in a tie."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), not r.allow))
    known = F.array(*(F.struct(F.lit(r.host).alias("host"), F.lit(r.path).alias("path"), F.lit(r.allow).alias("allow"),
                               F.lit(r.host + r.path).alias("rule")) for r in ordered))
    fits = F.filter(known, lambda r: ((host == r["host"]) | F.endswith(host, F.concat(F.lit("."), r["host"])))
                    & F.startswith(path, r["path"]))
    return F.get(fits, F.lit(0))


def address_key(url: Column) -> Column:
    """A hash of an address without scheme, fragment, tracking parameters and last slash."""
    query = F.regexp_replace(F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1), _TRACKING, "")
    plain = F.concat(host_of(url), F.regexp_replace(path_of(url), "/$", ""), F.regexp_replace(query, "[?&]$", ""))
    return F.when(F.instr(url, "://") > 0, F.xxhash64(plain))


def _targets(html: Column, url: Column) -> Column:
    """Addresses that a page redirects to or names as canonical, in full."""
    tags = F.regexp_extract_all(html, F.lit(r"(?i)<(?:link|meta)\b[^>]*>"), F.lit(0))
    links = F.filter(tags, lambda t: t.rlike(r"""(?i)\brel\s*=\s*["']?canonical\b|\bhttp-equiv\s*=\s*["']?refresh\b"""))

    def target(tag: Column) -> Column:
        given = F.regexp_extract(tag, r"""(?i)(?:\bhref\s*=|\burl\s*=)\s*["']?([^"'\s>]+)""", 1)
        given = F.replace(given, F.lit("&amp;"), F.lit("&"))
        site = F.regexp_extract(url, r"^[^:]*://[^/?#]*", 0)
        return (F.when(F.contains(given, F.lit("://")), given)
                .when(F.startswith(given, F.lit("//")), F.concat(F.lit("http:"), given))
                .when(F.startswith(given, F.lit("/")), F.concat(site, given))
                .when(given != "", F.concat(F.regexp_extract(url, r"^[^?#]*://[^?#]*/", 0), given)))
    return F.array_compact(F.transform(links, target))


def judge_pages(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url",
                html_col: str | None = "html") -> DataFrame:
    """Allow or block every page.

    Returns ``page_id, host, path, rule, verdict``. The longest rule that fits
    decides; a page without one follows its aliases, and is allowed if no rule
    speaks for or against any of them. Null addresses and those without ://
    have an empty host and path and no aliases. Repeated rows repeat. Null
    HTML has no links; ``html_col=None`` leaves links out.
    """
    url = F.col("url")
    html = F.col(html_col) if html_col else F.lit(None).cast("string")
    own = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), html.alias("html"))
    judged = cut_lineage(
        own.withColumns({"host": host_of(url), "path": path_of(url), "key": address_key(url),
                         "targets": F.transform(_targets(F.col("html"), url), address_key)})
        .select("page_id", "host", "path", "key", "targets", rule_for(F.col("host"), F.col("path"), rules).alias("r"))
        .select("page_id", "host", "path", "key", "targets", "r.rule", "r.allow"), "addresses")

    aliases = connected_components(judged.select("key", F.explode("targets").alias("target")))
    # Decisions spread over equal addresses and, with links, over whole components.
    decided = judged.where("key is not null and allow is not null").groupBy("key").agg(F.max("allow").alias("allow"))
    component = F.coalesce("component", "key")
    spread = (decided.join(aliases.withColumnRenamed("node", "key"), "key", "left")
              .groupBy(component.alias("component")).agg(F.max("allow").alias("alias_allow")))
    reached = (aliases.join(spread, "component").select(F.col("node").alias("key"), "alias_allow")
               .unionByName(spread.join(aliases, spread["component"] == aliases["node"], "left_anti")
                            .select(F.col("component").alias("key"), "alias_allow")))
    allowed = F.coalesce("allow", "alias_allow", F.lit(True))
    return (judged.join(reached, "key", "left")
            .select("page_id", "host", "path", "rule", F.when(allowed, "allow").otherwise("block").alias("verdict")))
