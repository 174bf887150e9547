"""Finding personal data, and the words that would give it away even without it.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their form. Each is a protected entity. Over the whole corpus, the words that
share documents with an entity are counted: a word most of whose documents hold
the same entity reveals it, so it is generalised wherever it stands, or removed
if it gives the entity away almost surely. Most entities are too rare for that;
for them, words are counted that reveal what they share with others: an
address's domain, or the first part of a number.

Everything here is built from column expressions; texts never leave the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from berthlake.operators.components import cut

# Forms of personal data. Possessive quantifiers and the guards before a form
# keep long runs of similar characters from being tried at each of their places.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: A word that can give an entity away: a letter, then letters or digits.
TERM = r"\p{L}[\p{L}\p{N}]++"

KINDS = ("email", "ip", "card", "phone", "general", "remove")
#: What each kind is replaced by in a cleaned text.
PLACEHOLDERS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "general": "[TERM]", "remove": ""}


def located(text: Column, pattern: str | Column) -> Column:
    """All matches as an array of start, end (in characters, end exclusive) and value."""
    matches, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, F.lit(pattern), -1)
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    state = F.struct(F.lit(0).alias("at"), none.alias("found"))

    def add(s: Column, pair: Column) -> Column:
        start = s.at + F.length(pair.gap)
        end = start + F.length(pair.match)
        return F.struct(end.alias("at"), F.concat(s.found, F.array(F.struct(
            start.alias("start"), end.alias("end"), pair.match.alias("value")))).alias("found"))

    pairs = F.arrays_zip(matches.alias("match"), F.slice(gaps, 1, F.size(matches)).alias("gap"))
    return F.when(F.size(matches) > 0, F.aggregate(pairs, state, add, lambda s: s.found)).otherwise(none)


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    each = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda d: d != ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda s, x: s + x) % 10 == 0


def personal_data(text: Column) -> Column:
    """Spans of personal data in a text, by start, then kind: start, kind (place in ``KINDS``), end and value."""
    digits = lambda v: F.regexp_replace(v, "[^0-9]", "")
    number = F.coalesce(text.rlike("[0-9]"), F.lit(False))
    forms = [
        (F.contains(text, F.lit("@")), EMAIL, lambda v: F.lit(True)),
        (number, IP, lambda v: v.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")),
        (number, CARD, lambda v: passes_luhn(digits(v))),
        (number & F.contains(text, F.lit("+")), PHONE, lambda v: F.length(digits(v)).between(10, 15)),
    ]
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    found = [F.when(possible, F.transform(F.filter(located(text, form), lambda s: ok(s.value)), lambda s: F.struct(
        s.start.alias("start"), F.lit(k).alias("kind"), s.end.alias("end"), s.value.alias("value")))).otherwise(none)
        for k, (possible, form, ok) in enumerate(forms)]
    return F.array_sort(F.concat(*found))


def _entities(spans: Column) -> Column:
    """The distinct entities of spans and what each shares with others: domain, network, card issuer or telephone exchange."""

    def both(s: Column) -> Column:
        digits = F.regexp_replace(s.value, "[^0-9]", "")
        part = (F.when(s.kind == 0, F.lower(F.substring_index(s.value, "@", -1))).when(s.kind == 1, F.substring_index(s.value, ".", 3))
                .when(s.kind == 2, F.substring(digits, 1, 6)).otherwise(F.substr(digits, F.lit(1), F.length(digits) - 4)))
        return F.array(F.struct(F.xxhash64(s.value).alias("id"), F.lit(True).alias("whole")),
                       F.struct(F.xxhash64(s.kind, part).alias("id"), F.lit(False).alias("whole")))

    return F.array_distinct(F.flatten(F.transform(spans, both)))


def _beyond_chance(together: Column, anywhere: Column, usual: Column) -> Column:
    """Whether a word shares more documents with something that a share ``usual`` of all hold than one in a million would by chance.

    By Chernoff's bound on the binomial distribution.
    """
    share = together / anywhere
    rest = F.coalesce((anywhere - together) * (F.log(1 - share) - F.log(1 - usual)), F.lit(0.0))
    return (share > usual) & (together * F.log(share / usual) + rest >= math.log(1e6))


def _words(text: Column) -> Column:
    """The distinct words of a text outside of personal data, as they are written."""
    outside = cleaned(text, personal_data(text), dict.fromkeys(KINDS, " "))
    return F.array_distinct(F.regexp_extract_all(outside, F.lit(TERM), F.lit(0)))


def _places(text: Column, words: Column, spans: Column, kind: int) -> Column:
    """Where the words of a ``kind`` stand whole in a text and in no span."""
    forms = F.transform(F.filter(words, lambda w: w.kind == kind), lambda w: w.word)
    # A word begins at the first letter of a run of letters and digits.
    pattern = F.concat(F.lit(r"(?<!\p{L}\p{N}{0,20})(?:"), F.array_join(forms, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    clear = lambda w: ~F.exists(spans, lambda s: (s.start < w.end) & (w.start < s.end))
    return F.when(F.size(forms) > 0, F.transform(F.filter(located(text, pattern), clear), lambda w: F.struct(
        w.start.alias("start"), F.lit(kind).alias("kind"), w.end.alias("end"))))


def find_personal_data(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), min_docs: int = 3, generalise: float = 0.5,
                       remove: float = 0.9) -> DataFrame:
    """Spans of personal data and of revealing words in each whole text.

    ``docs`` has ``doc_id`` and ``text``. A word reveals an entity if it
    shares ``min_docs`` documents or more with it, and if these are at least a
    share ``generalise`` of all documents that hold the word; from a share
    ``remove`` on it is to be removed. Such a word is marked wherever it stands,
    also in documents without the entity. The same holds for a word that reveals
    an address's domain, or the first part of a number, if they share more
    documents than chance explains.

    Result, a row per row of ``docs``: the columns ``keep``, then pii_spans, an
    array of start, kind (place in ``KINDS``) and end (start and end in
    characters, end exclusive), by start, then kind. Null and empty texts have no spans; repeated
    rows each get theirs.
    """
    lowered = lambda words: F.array_distinct(F.transform(words, F.lower))
    same = [F.xxhash64("doc_id", "text").alias("pii_key_a"), F.hash("text", "doc_id").alias("pii_key_b")]
    found = docs.select("text", personal_data(F.col("text")).alias("spans")).where(F.size("spans") > 0)
    holds = found.withColumn("row", F.monotonically_increasing_id()).select("row", "text", _entities(F.col("spans")).alias("entities"))
    holds = cut(holds.select("row", "entities", lowered(_words(F.col("text"))).alias("terms")))
    # Rarer entities can't share enough documents with any word. Without them, long lists of entities stay small.
    each = holds.select("row", F.explode("entities").alias("entity"))
    common = each.groupBy("entity").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") >= min_docs)
    common = each.join(common, "entity").groupBy("row").agg(F.collect_list(F.struct("entity", "holders")).alias("common"))
    together = (holds.join(common, "row").select("common", F.explode("terms").alias("term"))
                .select("term", F.explode("common").alias("c")).groupBy("c.entity", "c.holders", "term")
                .agg(F.count(F.lit(1)).alias("together")).where(F.col("together") >= min_docs))
    # Counted over all documents, so that what a word reveals is measured against everything else it is used for.
    anywhere = (docs.select(F.explode(lowered(_words(F.col("text")))).alias("term"))
                .groupBy("term").agg(F.count(F.lit(1)).alias("anywhere")))
    share = F.col("together") / F.col("anywhere")
    kind = F.when(share >= remove, KINDS.index("remove")).otherwise(KINDS.index("general"))
    told = F.col("entity.whole") | _beyond_chance(F.col("together"), F.col("anywhere"), F.col("holders") / max(docs.count(), 1))
    telling = cut(together.join(anywhere, "term").where((share >= generalise) & told).groupBy("term").agg(F.max(kind).alias("kind")))
    # So few words fit into every task, which spares dealing out all words of all documents.
    telling = F.broadcast(telling) if telling.count() <= 200_000 else telling
    terms = (docs.select(*same, F.explode(_words(F.col("text"))).alias("word")).withColumn("term", F.lower("word"))
             .join(telling, "term").groupBy("pii_key_a", "pii_key_b").agg(F.collect_set(F.struct("word", "kind")).alias("pii_terms")))
    text, words, base = F.col("text"), F.col("pii_terms"), F.col("pii_base")
    bare = F.transform(personal_data(text), lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.end.alias("end")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    places = [F.coalesce(_places(text, words, base, KINDS.index(k)), none) for k in ("general", "remove")]
    return (docs.select(*dict.fromkeys([*keep, "text"]), *same, bare.alias("pii_base")).join(terms, ["pii_key_a", "pii_key_b"], "left")
            .select(*keep, F.array_sort(F.concat(base, *places)).alias("pii_spans")))


def cleaned(text: Column, spans: Column, placeholders: dict[str, str] = PLACEHOLDERS) -> Column:
    """The text with every span replaced by its placeholder; of overlapping spans the first one names it."""
    placeholder = lambda kind: F.element_at(F.array(*(F.lit(placeholders[k]) for k in KINDS)), kind + 1)
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    step = lambda s, x: F.when(x.start >= s.at, F.struct(x.end.alias("at"), F.concat(s.out, F.array(
        F.substr(text, s.at + 1, x.start - s.at), placeholder(x.kind))).alias("out"))).otherwise(
        F.struct(F.greatest(s.at, x.end).alias("at"), s.out.alias("out")))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, state, step, lambda s: F.concat(
        F.array_join(s.out, ""), F.substr(text, s.at + 1, F.length(text)))))


def named_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    name = lambda kind: F.element_at(F.array(*map(F.lit, KINDS)), kind + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s.kind), s.start, s.end)), ",")
