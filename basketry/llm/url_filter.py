"""Deciding from its address alone whether a web page is crawled.

Two layers, in this order:

1. site rules: an allow or block verdict for a domain with all its
   subdomains, from a path prefix on; the longest fitting rule decides;
2. a weighted vocabulary for everything else: an Aho-Corasick automaton
   finds the terms of the host and path in one pass, a term counts only
   between characters that are neither letters nor digits, and a page is
   rejected on one strict term or on several distinct soft terms.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms that name unwanted content by themselves.
STRICT_TERMS = (
    "porn", "porno", "xxx", "hentai", "escorts", "camgirls", "casino", "viagra", "cialis",
    "malware", "phishing", "warez", "spam",
)
# Terms that also occur on ordinary sites; several different ones are needed.
SOFT_TERMS = (
    "adult", "ads", "bet", "bets", "betting", "cheap", "crack", "deals", "farm", "free",
    "loan", "loans", "pills", "pharma", "poker", "sex", "slots", "track", "win", "x",
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                  "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest of the rules (``domain/path``) that covers an address, or null."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, rest = rule.partition("/")
        covered = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + rest)
        fits = F.when(covered, F.lit(rule)).otherwise(fits)
    return fits


@lru_cache(maxsize=4)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    terms = ahocorasick.Automaton()
    for term in soft:
        terms.add_word(term, (term, False))
    for term in strict:
        terms.add_word(term, (term, True))
    terms.make_automaton()
    return terms


def count_terms(address: str, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    """Distinct strict and soft terms of an address that stand between boundaries."""
    found = set()
    for last, (term, is_strict) in _automaton(strict, soft).iter(address):
        first = last + 1 - len(term)
        if not (first and address[first - 1].isalnum() or address[last + 1:last + 2].isalnum()):
            found.add((term, is_strict))
    n_strict = sum(is_strict for _, is_strict in found)
    return n_strict, len(found) - n_strict


def judge_urls(pages: DataFrame, rules: dict[str, str], strict: Iterable[str] = STRICT_TERMS,
               soft: Iterable[str] = SOFT_TERMS, soft_needed: int = 2,
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Allow or block every page by its URL.

    ``rules`` maps ``domain/path`` to ``allow`` or ``block``; it is a short
    list kept by people and becomes part of the query plan.  Returns one row
    per input row: the id, ``host``, ``path``, ``rule`` (null when none
    fits), ``n_strict`` and ``n_soft`` distinct terms found, and ``verdict``.
    A null URL, or one without ``://``, has an empty host and path and is
    allowed.  Repeated rows give repeated results; other columns are ignored.
    Everything is local to a row.
    """
    strict, soft = tuple(strict), tuple(soft)

    @F.pandas_udf("n_strict int, n_soft int")
    def terms(addresses: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_terms(a, strict, soft) for a in addresses],
                            columns=["n_strict", "n_soft"])

    verdict_of_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        verdict_of_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(verdict_of_rule)
    rejected = (F.col("terms.n_strict") > 0) | (F.col("terms.n_soft") >= soft_needed)
    return (pages.select(id_column, url_host(F.col(url_column)).alias("host"),
                         url_path(F.col(url_column)).alias("path"))
            .withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
            .withColumn("terms", terms(F.lower(F.concat("host", "path"))))
            .select(id_column, "host", "path", "rule", "terms.n_strict", "terms.n_soft",
                    F.coalesce(verdict_of_rule, F.when(rejected, "block").otherwise("allow"))
                    .alias("verdict")))
