"""Allow or block pages by explicit URL rules, falling back to host reputation."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    translate,
    when,
    zeroifnull,
)

from changeweir.llm.columns import quoted_col, sanitised_text_col
from changeweir.llm.link_graph import host_reputation
from changeweir.operators.lookup import reference_lookup
from changeweir.sources.scratch import stash

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Also match comments, scripts and styles so that links inside them are skipped.
_LINK_TAGS = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1|\z)|a(\s[^<>]*+))"
_LINKED_HOST = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s]+)"""
_NOT_ENDORSED = r"""(?i)\srel\s*=\s*(?:["'][^"']*)?\b(?:nofollow|sponsored|ugc)\b"""


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host from the first ``://`` to ``/``, ``?`` or ``#``, or empty."""
    return _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return regexp_extract(url, _HOST_AND_PATH, 2)


def extract_host_links(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Extract ``(source, target)`` host links, excluding nofollow, sponsored and ugc links."""
    tags = regexp_extract_all(sanitised_text_col(html_col), lit(_LINK_TAGS), 2)
    return (
        pages.select(
            extract_host(sanitised_text_col(url_col)).alias("source"),
            explode(tags).alias("tag"),
        )
        .filter(col("tag").contains("//") & ~col("tag").rlike(_NOT_ENDORSED))
        .select(
            "source",
            _ascii_lower(regexp_extract("tag", _LINKED_HOST, 1)).alias("target"),
        )
        .filter((col("source") != "") & (col("target") != ""))
    )


def _rules_per_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each ``host`` that matches a rule, with its ``rules`` sorted by precedence."""
    rules = (
        rules.select(col("host").alias("domain"), "path", "verdict").dropna().distinct()
    )
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    suffixes = [
        substring_index("host", ".", -depth) for depth in range(1, max_depth + 1)
    ]
    host_domains = hosts.select(
        "host", explode(array_distinct(array(*suffixes))).alias("domain")
    )
    name = concat("domain", "path")
    precedence = struct(-length(name), col("verdict") != BLOCK)
    rule = struct(precedence.alias("precedence"), name.alias("name"), "path", "verdict")
    return (
        reference_lookup(host_domains, rules, ["domain"])
        .groupBy("host")
        .agg(sort_array(collect_list(rule)).alias("rules"))
    )


def _first_matching_rule(path: Column) -> Column:
    return get(F.filter("rules", lambda rule: path.startswith(rule["path"])), 0)


@dataclass(frozen=True)
class UrlFilter:
    """Filters pages by any number of ``rules``, with a reputation threshold for unmatched pages.

    A rule (see ``RULE_SCHEMA``) matches pages on its host and all subdomains whose path starts with
    the rule's path. The longest match wins, and block takes precedence over allow in a tie. Rules
    containing a null are ignored. An unmatched page is blocked if its host's distrust is greater
    than or equal to both ``min_distrust`` and the host's trust.
    """

    rules: DataFrame
    min_distrust: float = 0.1
    damping: float = 0.85
    tolerance: float = 1e-3
    url_col: str = "url"
    html_col: str = "html"

    def seeds(self, pages: DataFrame, blocked_words: Sequence[str] = ()) -> DataFrame:
        """Derive ``(host, trusted)`` seeds from the pages' hosts when there is no curated list.

        A host is blocked if its name contains one of ``blocked_words``, delimited by dots or
        hyphens. Otherwise it takes the rules' verdict for its home page, or is omitted if no rule
        matches.
        """
        hosts = self._hosts(pages)
        is_trusted = _first_matching_rule(lit("/"))["verdict"] == ALLOW
        if blocked_words:
            blocked_pattern = "|".join(map(re.escape, blocked_words))
            is_trusted &= ~col("host").rlike(
                f"(?:^|[.-])(?:{blocked_pattern})(?:$|[.-])"
            )
        host_rules = hosts.join(_rules_per_host(hosts, self.rules), "host", "left")
        return host_rules.select("host", is_trusted.alias("trusted")).dropna()

    def judge(
        self, pages: DataFrame, seeds: DataFrame, id_col: str = "page_id"
    ) -> DataFrame:
        """Return each row's id, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

        Reputation propagates from ``seeds`` along the links in all pages; see ``host_reputation``.
        A null URL, or one without ``://``, has an empty host and path. Null HTML has no links, and
        a host unreachable from any seed is allowed by default. Duplicate rows are preserved, other
        columns are ignored, and empty input gives empty output.
        """
        links = extract_host_links(pages, self.url_col, self.html_col)
        reputation = host_reputation(links, seeds, self.damping, self.tolerance)
        host_rules = _rules_per_host(self._hosts(pages), self.rules)
        hosts = stash(host_rules.join(reputation, "host", "full"), "hosts")
        url = sanitised_text_col(self.url_col)
        parsed_urls = pages.select(
            quoted_col(id_col).alias("id"),
            extract_host(url).alias("host"),
            extract_path(url).alias("path"),
        )
        is_distrusted = col("distrust") >= greatest("trust", lit(self.min_distrust))
        reputation_verdict = when(is_distrusted, BLOCK).otherwise(ALLOW)
        return (
            reference_lookup(parsed_urls, hosts, ["host"], "left")
            .withColumn("rule", _first_matching_rule(col("path")))
            .select(
                col("id").alias(id_col),
                "host",
                "path",
                col("rule.name").alias("rule"),
                coalesce("rule.verdict", reputation_verdict).alias("verdict"),
                *[zeroifnull(score).alias(score) for score in ("trust", "distrust")],
            )
        )

    def _hosts(self, pages: DataFrame) -> DataFrame:
        return stash(
            pages.select(
                extract_host(sanitised_text_col(self.url_col)).alias("host")
            ).distinct(),
            "hosts",
        )
