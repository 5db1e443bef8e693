"""Judging pages by their url: site rules first, then a weighted vocabulary.

An Aho-Corasick automaton finds all terms of the vocabulary in one pass over a
text.  A find counts if no letter or digit touches it.  One strict term
anywhere in the url, or several distinct soft ones before its query, block a
page; a rule for the page's site overrides that.  Soft terms in a query are
mostly names of tracking parameters.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectra.llm.rows import map_rows

#: One of these blocks a page: sexual content and gambling.
STRICT = ("adult", "bdsm", "bingo", "blackjack", "casino", "casinos", "escort", "escorts", "gambling",
          "hentai", "jackpot", "milf", "nude", "nudes", "poker", "porn", "porno", "roulette", "sex",
          "sexcam", "slots", "viagra", "cialis", "xxx")
#: Two different ones of these block a page: words of advertising and link farms.
SOFT = ("ad", "ads", "affiliate", "bet", "bets", "betting", "bonus", "cheap", "clickbait", "coupon",
        "crypto", "deal", "deals", "discount", "farm", "free", "hot", "loan", "loans", "lottery",
        "pharmacy", "pill", "pills", "popup", "prize", "promo", "replica", "seo", "spam", "sponsor",
        "track", "tracker", "tracking", "win", "winner")
SOFT_LIMIT = 2

URL = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
QUERY = re.compile("[?#]")
LOWER = {c: c + 32 for c in range(65, 91)}


def url_verdicts(pages: DataFrame, rules: Iterable[tuple[str, str]] = (), *,
                 strict: Iterable[str] = STRICT, soft: Iterable[str] = SOFT,
                 soft_limit: int = SOFT_LIMIT, id_col: str = "page_id",
                 url_col: str = "url") -> DataFrame:
    """One row per row of ``pages``: host, path, the rule that fits, and the verdict.

    ``rules`` are pairs of a verdict and ``host/path``.  A rule fits its host
    and all subdomains if the page's path starts with the rule's; the longest
    that fits decides, and blocks if two are equally long.  ``terms`` are the
    distinct strict terms of the whole url, percent-encoded or not, and the
    soft ones of host and path.  Urls without ``://`` have neither host nor
    path; their soft terms count up to the query.  Null urls are allowed.
    """
    strict = {t.lower() for t in strict}
    weights = {t.lower(): 1 for t in soft} | {t: soft_limit for t in strict}
    by_host = defaultdict(list)
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        by_host[host].append((len(rule), verdict == "block", slash + path, rule, verdict))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = _automaton(weights)
        for batch in batches:
            rows = []
            for url in batch["url"]:
                url = url or ""
                found = URL.search(url)
                host, path = (found[1].translate(LOWER), found[2]) if found else ("", "")
                labels = host.split(".")
                fits = [r for i in range(len(labels)) for r in by_host.get(".".join(labels[i:]), ())
                        if path.startswith(r[2])]
                plain = host + path if found else QUERY.split(url, maxsplit=1)[0]
                anywhere = strict.intersection(_terms(matcher, unquote(url).translate(LOWER)))
                terms = sorted(anywhere.union(_terms(matcher, plain.translate(LOWER))))
                own = "block" if sum(weights[t] for t in terms) >= soft_limit else "allow"
                _, _, _, rule, verdict = max(fits, default=(0, 0, "", None, own))
                rows.append((host, path, rule, verdict, terms))
            yield pd.concat([batch[["id"]].reset_index(drop=True), pd.DataFrame(
                rows, columns=["host", "path", "rule", "verdict", "terms"])], axis=1)

    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    return map_rows(
        pages, run, "host string, path string, rule string, verdict string, terms array<string>"
    ).withColumnRenamed("id", id_col)


def _automaton(terms: Iterable[str]):
    import ahocorasick

    out = ahocorasick.Automaton()
    for term in terms:
        out.add_word(term, term)
    out.make_automaton()
    return out


def _terms(matcher, text: str) -> set[str]:
    """The distinct terms in ``text`` that no letter or digit touches."""
    found = set()
    for end, term in matcher.iter(text) if len(matcher) else ():
        start = end - len(term) + 1
        if not text[end + 1:end + 2].isalnum() and not (start and text[start - 1].isalnum()):
            found.add(term)
    return found
