"""Personal data in text: patterns propose spans, checksums and ranges confirm them,
and words nearby raise a span's score. Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Countries by the length of their account numbers (IBAN).
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBANS = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, codes in IBAN_LENGTHS.items())

# Possessive quantifiers keep the matches and spare Java's regex engine its recursion on
# long runs. A match starts where a run starts, or where the match before it ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBANS})\b",
    "secret": r"\b[A-Za-z0-9_-]{24,}+\b",
}
# A character that every match holds; texts without one skip the pattern.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
BASE_KINDS = ("email", "ip", "card", "phone")
# Words within CONTEXT_CHARS before a span that speak for its kind.
CONTEXT = {
    "email": r"(?i)mail|contact|write",
    "ip": r"(?i)\bip\b|address|server|host",
    "card": r"(?i)card|visa|credit|karte|tarjeta|carte",
    "phone": r"(?i)phone|call|tel|fax|mobil",
    "iban": r"(?i)iban|account|konto|cuenta|compte|bank",
    "secret": r"(?i)token|secret|passw|api.?key|private.?key|credential",
}
CONTEXT_CHARS = 40
BASE_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8, "secret": 0.3}
CONTEXT_BONUS = 0.2
LEAST_SCORE = 0.5
BLOCK = 1024


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn check."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total, i):
        digit = F.substr(digits, i, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when((F.length(digits) - i) % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def _mod_97(iban: Column) -> Column:
    """Whether an IBAN without spaces leaves 1 modulo 97, its first four characters moved last."""
    moved = F.concat(F.substr(iban, F.lit(5)), F.substr(iban, F.lit(1), F.lit(4)))

    def add(rest, i):
        code = F.ascii(F.substr(moved, i, F.lit(1)))
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add) == 1


def _confirmed(kind: str, match: Column) -> Column:
    """The check that a pattern's match must pass."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        part = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "iban":
        return _mod_97(F.replace(match, F.lit(" "), F.lit("")))
    if kind == "secret":  # letters and digits mixed, as random keys are
        return match.rlike("[0-9].*[0-9].*[0-9].*[0-9]") & match.rlike("[A-Za-z].*[A-Za-z].*[A-Za-z]")
    return F.lit(True)


def _let(value: Column, body) -> Column:
    """``body(value)``, with the value worked out once.

    A column that is read inside a lambda may be worked out anew for each entry."""
    return F.get(F.transform(F.array(value), body), 0)


def _before(values: Column, combine) -> Column:
    """For each number of an array, ``combine`` over 0 and all numbers before it.

    The array is cut into about as many blocks as a block has entries. A block starts from
    the totals of those before it, so no entry reads more than its own block."""
    step = F.ceil(F.sqrt(F.size(values))).cast("int")
    blocks = lambda k: F.sequence(F.lit(0), k - 1)

    def within(k, starts):
        def one(_, i):
            return F.aggregate(F.slice(values, i - i % k + 1, i % k), F.get(starts, (i / k).cast("int")), combine)

        return F.transform(values, one)

    def blocked(k):
        total = F.transform(blocks(k), lambda b: F.aggregate(F.slice(values, b * k + 1, k), F.lit(0), combine))
        starts = _let(total, lambda t: F.transform(blocks(k), lambda b: F.aggregate(F.slice(t, F.lit(1), b), F.lit(0), combine)))
        return _let(starts, lambda s: within(k, s))

    return F.when(F.size(values) > 0, _let(step, blocked)).otherwise(values)


def _cut(text: Column) -> Column:
    """A text in blocks of ``BLOCK`` characters, so that a place is found without reading up to it."""
    return F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{BLOCK}}}+"), F.lit(0))


def _piece(blocks: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to ``end`` of a text cut by :func:`_cut`."""
    first = F.floor(start / BLOCK).cast("int")
    whole = F.array_join(F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1), "")
    return F.substr(whole, start - first * BLOCK + 1, F.greatest(end - start, F.lit(0)))


def _spans(kind: str, text: Column, blocks: Column, matches: Column) -> Column:
    """The confirmed matches of one kind as (kind, start, end, score), in order.

    The lengths of the matches and of the text between them give the places."""

    def places(gaps, widths, before):
        def place(match, i):
            start = F.get(before, i) + F.get(gaps, i)
            end = F.get(before, i) + F.get(widths, i)
            return F.struct(start.alias("start"), end.alias("end"), _confirmed(kind, match).alias("good"))

        return F.filter(F.transform(matches, place), lambda s: s["good"])

    def scored(span):
        near = _piece(blocks, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)), span["start"]).rlike(CONTEXT[kind])
        score = F.lit(BASE_SCORE[kind]) + F.when(near, CONTEXT_BONUS).otherwise(0.0)
        return F.struct(
            F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
            F.least(score, F.lit(1.0)).alias("score"),
        )

    gaps = F.transform(F.split(text, PATTERNS[kind], -1), lambda g: F.length(g))
    widths = lambda g: F.transform(matches, lambda m, i: F.length(m) + F.get(g, i))
    total = lambda g, w: _let(_before(w, lambda x, y: x + y), lambda b: places(g, w, b))
    found = _let(gaps, lambda g: _let(widths(g), lambda w: total(g, w)))
    return F.transform(found, scored)


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``pii_spans``: every span of personal data in the whole text, by kind and then start.

    A span is (kind, start, end, score), in code points, its end exclusive. E-mail
    addresses, IPv4 addresses, payment cards and phone numbers always stay once
    confirmed. Bank accounts and secrets also need ``LEAST_SCORE``, so a random-looking
    string counts as a secret only near a word that says so. A null or empty text has no
    spans. Repeated rows each keep their own.
    """
    text = F.col("_text")
    docs = docs.drop("pii_spans")
    out = docs.select(F.struct("*").alias("_row"), F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    found = lambda kind: F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    none = F.array().cast("array<string>")
    out = out.withColumns(
        {f"_{k}": F.when(F.contains(text, F.lit(NEEDS[k])), found(k)).otherwise(none) if k in NEEDS else found(k) for k in PATTERNS}
    )
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    any_match = F.greatest(*[F.size(f"_{k}") for k in PATTERNS]) > 0
    out = out.withColumn("_blocks", F.when(any_match, _cut(text)).otherwise(none))
    found = []
    for kind in PATTERNS:
        matches = F.col(f"_{kind}")
        spans = F.when(F.size(matches) > 0, _let(F.col("_blocks"), lambda b: _spans(kind, text, b, matches))).otherwise(empty)
        if kind not in BASE_KINDS:
            spans = F.filter(spans, lambda s: s["score"] >= LEAST_SCORE)
        found.append(spans)
    return out.select(*[F.col("_row")[c].alias(c) for c in docs.columns], F.concat(*found).alias("pii_spans"))


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace each span found by :func:`find_personal_data` with its kind in angle brackets.

    Spans that overlap are masked as one, under the kind that starts first. Everything
    else in the text stays as it is; a null text stays null.
    """
    found = find_personal_data(docs, text_column)
    text = F.col(text_column)
    ordered = F.array_sort(
        F.transform("pii_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    )

    # A span is masked from the furthest end before it; one that starts earlier joins the mask there.
    out = found.withColumn("_spans", ordered)

    def pieces(blocks, at):
        def piece(span, i):
            mask = F.concat(_piece(blocks, F.get(at, i), span["start"]), F.lit("<"), span["kind"], F.lit(">"))
            return F.when(span["start"] >= F.get(at, i), mask).otherwise("")

        return F.array_join(F.transform("_spans", piece), "")

    ends = F.transform("_spans", lambda s: s["end"])
    furthest = _let(ends, lambda e: _before(e, lambda x, y: F.greatest(x, y)))
    parts = _let(_cut(text), lambda blocks: _let(furthest, lambda at: pieces(blocks, at)))
    rest = F.substr(text, F.array_max(ends) + 1)
    masked = F.concat(parts, rest)
    out = out.withColumn("_masked", F.when(F.size("pii_spans") > 0, masked).otherwise(text))
    return out.select(*[F.col("_masked" if c == text_column else c).alias(c) for c in docs.columns if c != "pii_spans"])
