"""Allow or block web pages by URL.

Manually curated host and path rules take precedence. If none matches, a weighted vocabulary is
used: an Aho-Corasick automaton searches the whole URL for its terms, and one strict term or several
distinct soft terms block the URL. A term matches only between non-letter characters, so "sex" does
not match "sussex".
"""

from __future__ import annotations

import string
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, translate, when

from stowbook.llm.workers import map_texts, broadcast_per_worker

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Terms that on their own mark a site as adult, pirated or malicious.
STRICT_TERMS = """
    camgirl camgirls hentai keygen porn porno pornography ransomware sexcam warez xxx
""".split()

# Terms that are common on adult, gambling and spam sites but harmless alone, keyed by weight.
SOFT_TERMS = {
    3: """
        betting casino casinos cialis erotic escort escorts jackpot nsfw nude nudes payday
        phishing spam viagra
    """.split(),
    2: """
        ads adserver adult affiliate bet bingo clickbait crack gambling lottery pills poker popup
        replica roulette sex sexy slots torrent
    """.split(),
    1: """
        bonus cams cash cheap click dating free girls hot loans prize promo track tracker win
        winner
    """.split(),
}


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Vocabulary:
    """Lowercase terms. Two or more soft terms block a URL if their weights reach ``soft_limit``."""

    strict: Collection[str]
    soft: Mapping[str, int]
    soft_limit: int = 3


DEFAULT_VOCABULARY = Vocabulary(
    frozenset(STRICT_TERMS),
    {term: weight for weight, terms in SOFT_TERMS.items() for term in terms},
)

FINDINGS_SCHEMA = "terms array<string>, n_strict int, n_soft int, soft_weight int"


def classify_urls(
    pages: DataFrame,
    rules: Iterable[Rule] = (),
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, vocabulary ``findings`` and ``verdict`` for each ``url``.

    The host follows the first ``://``, with ASCII letters lowercased; the path ends at ``?`` or
    ``#``. The longest matching rule wins, and ties resolve to block. A null URL, or one without
    ``://``, gets an empty host and path but is still checked against the vocabulary. Rows are
    classified independently, without a shuffle. Existing columns with these names are overwritten;
    all others are preserved.
    """
    matcher = broadcast_per_worker(pages.sparkSession, TermMatcher, vocabulary)
    url, rules = coalesce("url", lit("")), sorted(rules, key=_precedence)
    host, path = (regexp_extract(url, HOST_AND_PATH_PATTERN, group) for group in (1, 2))
    findings = col("findings")
    is_blocked = (findings["n_strict"] > 0) | (
        (findings["n_soft"] > 1) & (findings["soft_weight"] >= vocabulary.soft_limit)
    )
    return pages.withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
            "findings": map_texts(
                url, lambda urls: matcher.value.find(urls), FINDINGS_SCHEMA
            ),
        }
    ).withColumns(
        {
            "rule": coalesce(
                *[when(_matches_rule(rule), rule.host + rule.path) for rule in rules],
                lit(None).cast("string"),
            ),
            "verdict": coalesce(
                *[when(_matches_rule(rule), rule.verdict) for rule in rules],
                when(is_blocked, BLOCK).otherwise(ALLOW),
            ),
        }
    )


class TermMatcher:
    """Matches vocabulary terms in URLs after percent-decoding and lowercasing them."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._automaton = Automaton()
        for term in [*vocabulary.strict, *vocabulary.soft]:
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def find(self, urls: pa.BinaryArray) -> pa.StructArray:
        fields = [(name, pa.int32()) for name in ("n_strict", "n_soft", "soft_weight")]
        findings = [self._weigh(self._terms_in(url)) for url in urls.to_pylist()]
        return pa.array(
            findings, pa.struct([("terms", pa.list_(pa.string())), *fields])
        )

    def _terms_in(self, url: bytes) -> set[str]:
        text = f" {unquote(url).lower()} "
        matches = self._automaton.iter(text) if len(self._automaton) else ()
        return {
            term
            for end_idx, term in matches
            if not text[end_idx - len(term)].isalpha()
            and not text[end_idx + 1].isalpha()
        }

    def _weigh(self, terms: set[str]) -> tuple[list[str], int, int, int]:
        soft_weights = [
            self._vocabulary.soft[t] for t in terms if t not in self._vocabulary.strict
        ]
        return (
            sorted(terms),
            len(terms) - len(soft_weights),
            len(soft_weights),
            sum(soft_weights),
        )


def _precedence(rule: Rule) -> tuple[int, bool]:
    if rule.verdict not in (ALLOW, BLOCK):
        raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {rule.verdict}")
    return -len(rule.host + rule.path), rule.verdict == ALLOW


def _matches_rule(rule: Rule) -> Column:
    host_matches = (col("host") == rule.host) | col("host").endswith(f".{rule.host}")
    return host_matches & col("path").startswith(rule.path)
