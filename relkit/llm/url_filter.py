"""URL filter: host rules first, then a weighted vocabulary of suspicious words."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A term of weight 1 rejects a URL alone; lighter ones only together.
URL_TERMS = {
    "casino": 1.0, "porn": 1.0, "xxx": 1.0, "viagra": 1.0, "pills": 1.0, "bets": 1.0, "spam": 1.0,
    "jackpot": 1.0, "escort": 1.0, "warez": 1.0, "malware": 1.0, "phishing": 1.0,
    "cheap": 0.5, "free": 0.5, "win": 0.5, "ads": 0.5, "track": 0.5, "bonus": 0.5, "bet": 0.5,
    "adult": 0.5, "poker": 0.5, "loan": 0.5, "loans": 0.5, "deal": 0.5, "deals": 0.5, "popup": 0.5,
    "click": 0.5, "crack": 0.5, "torrent": 0.5, "pharma": 0.5, "slots": 0.5, "replica": 0.5,
}


def term_weights(terms: Mapping[str, float]):
    """A Spark function: the summed weight of the distinct ``terms`` in a URL.

    One Aho-Corasick pass finds every term, whatever their number. A hit counts only
    between characters that are neither letters nor digits, so ``essex`` has no ``sex``.
    """
    terms = {word.lower(): float(weight) for word, weight in terms.items()}

    def weigh(urls: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = ahocorasick.Automaton()
        for word in terms:
            automaton.add_word(word, word)
        automaton.make_automaton()

        def weight(url: str | None) -> float:
            text = (url or "").lower()
            found = set()
            for last, word in automaton.iter(text):
                first = last - len(word)
                if (first < 0 or not text[first].isalnum()) and not text[last + 1 : last + 2].isalnum():
                    found.add(word)
            return sum(terms[word] for word in found)

        for batch in urls:
            yield pd.Series([weight(url) for url in batch], dtype="float64")

    return F.pandas_udf(weigh, "double")


def judge_urls(
    pages: DataFrame, rules: Mapping[str, str], terms: Mapping[str, float] = URL_TERMS, reject_at: float = 1.0
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``term_weight`` and ``verdict`` to rows with a ``url``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. A rule fits its host and all
    its subdomains where the URL's path starts with the rule's; the longest that fits
    decides. Without one, a URL is blocked when the weights of the distinct terms in it
    reach ``reject_at``. A null URL, or one without ``://``, has an empty host and path
    and is allowed unless its words reject it. Columns of these names are replaced.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    part = lambda group: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    out = pages.withColumn("host", F.translate(part(1), upper, lower)).withColumn("path", part(2))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):  # the last that fits wins
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(rules[text])).otherwise(verdict)
    weight = term_weights(terms)(F.col("url")) if terms else F.lit(0.0)
    by_terms = F.when(F.col("term_weight") >= reject_at, "block").otherwise("allow")
    return out.withColumns({"rule": rule, "term_weight": weight}).withColumn("verdict", F.coalesce(verdict, by_terms))
