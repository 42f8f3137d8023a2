"""Personal data and the terms that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Removing them is not enough when a rare word in the same text names the same
person, so corpus counts tell how much each term reveals: the pointwise mutual
information of term and entity, against the entity's own information.  A term
that carries nearly all of it is reported as a span wherever it stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadlake.llm.spans import find, listed, no_spans, number_of, span
from cadlake.session import staged

# A match starts where the one before ended or where no longer run of the same characters does.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
CARD = r"(?:\G|(?<![0-9]))[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NO_WORD = r"[^\p{L}]+"


def passes_luhn(digits: Column) -> Column:
    """Check digit test over a string of digits."""
    places = F.sequence(F.lit(1), F.length(digits))

    def worth(place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place + 1, F.lit(1)).cast("int")
        twice = digit * 2
        return F.when(place % 2 == 1, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(places, F.lit(0), lambda total, place: total + worth(place)) % 10 == 0


def _is_card(value: Column) -> Column:
    digits = F.translate(value, " -", "")
    return F.when(F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(F.lit(False))


def pattern_spans(text: Column) -> Column:
    """Spans of all four kinds, kind after kind, each from left to right."""
    digits = text.rlike("[0-9]")
    email = F.when(F.contains(text, F.lit("@")), find(text, EMAIL, "email")).otherwise(no_spans())
    ip = F.when(text.rlike(r"[0-9]\.[0-9]"), F.filter(find(text, IP, "ip"), lambda s: s["value"].rlike(IP_PARTS))).otherwise(no_spans())
    card = F.when(digits, F.filter(find(text, CARD, "card"), lambda s: _is_card(s["value"]))).otherwise(no_spans())
    count = lambda value: F.length(F.regexp_replace(value, "[^0-9]", ""))
    phone = F.when(F.contains(text, F.lit("+")), F.filter(find(text, PHONE, "phone"), lambda s: count(s["value"]).between(8, 15))).otherwise(no_spans())
    return F.concat(email, ip, card, phone)


def _words(text: Column) -> Column:
    """Distinct words as written; those inside e-mail addresses belong to the address."""
    bare = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, EMAIL, " ")).otherwise(text)
    return F.array_remove(F.array_distinct(F.split(bare, NO_WORD)), "")


def _terms(words: Column) -> Column:
    return F.array_distinct(F.transform(words, F.lower))


def revealing_terms(texts: DataFrame, threshold: float, support: int) -> DataFrame:
    """Terms whose mutual information with an entity reaches ``threshold`` of the entity's information.

    ``texts`` has a ``row`` hash, distinct ``entities`` and distinct ``words``
    of each text.  Everything is counted in distinct texts, so copies change
    nothing.  Pairs seen in fewer than ``support`` texts are chance.
    """
    held = staged(texts.select("row", "entities", F.when(F.size("entities") > 0, _terms(F.col("words"))).alias("terms")), "entities")
    total = float(held.select("row").distinct().count() or 1)
    every = texts.select("row", _terms(F.col("words")).alias("terms")).dropDuplicates(["row"]).select(F.explode("terms").alias("term"))
    counts = staged(every.groupBy("term").agg(F.count("*").alias("n_term")).filter(F.col("n_term") >= support), "term-counts")
    entities = held.select("row", F.explode("entities").alias("entity")).distinct()
    repeated = entities.groupBy("entity").agg(F.count("*").alias("n_entity")).filter((F.col("n_entity") >= support) & (F.col("n_entity") < total))
    named = staged(entities.join(repeated, "entity"), "repeated-entities")
    terms = held.join(named.select("row").distinct(), "row", "left_semi").select("row", F.explode("terms").alias("term")).distinct().join(counts, "term")

    def reveals(n_pair: Column) -> Column:
        mutual = F.log2(n_pair * total / (F.col("n_entity") * F.col("n_term")))
        return mutual >= threshold * F.log2(total / F.col("n_entity"))

    # A pair has no more texts than its entity or its term: terms too common even then are not paired.
    able = (named["row"] == terms["row"]) & reveals(F.least("n_entity", "n_term"))
    pairs = named.join(terms, able).groupBy("entity", "term", "n_entity", "n_term").agg(F.count("*").alias("n_pair"))
    return pairs.filter((F.col("n_pair") >= support) & reveals(F.col("n_pair"))).select("term").distinct()


def _places(text: Column, words: Column, base: Column) -> Column:
    """Spans of all ``words`` in ``text`` outside of the ``base`` spans."""
    whole = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(words, "|"), F.lit(r")(?!\p{L})"))
    outside = F.filter(find(text, whole, "term"), lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return F.transform(outside, lambda s: span("term", s["start"], s["end"], F.lower(s["value"])))


def find_personal_data(docs: DataFrame, threshold: float = 0.9, support: int = 3) -> DataFrame:
    """``doc_id``, ``base`` (pattern spans) and ``terms`` (spans of revealing terms) of every row.

    Null and empty texts have no spans.  Use ``spans.redacted`` to replace both
    kinds of span in the text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("row"), text.alias("text"), pattern_spans(text).alias("base"))
    entities = F.array_distinct(F.transform("base", lambda s: F.xxhash64(s["kind"], s["value"])))
    words = docs.select(F.xxhash64(text).alias("row"), _words(text).alias("words"))
    terms = staged(revealing_terms(rows.select("row", entities.alias("entities"), _words(F.col("text")).alias("words")), threshold, support), "revealing-terms")
    hits = words.select("row", F.explode("words").alias("word")).join(terms, F.lower("word") == F.col("term"), "left_semi")
    per_text = staged(hits.groupBy("row").agg(F.sort_array(F.collect_set("word")).alias("words")), "revealing-words")
    placed = F.when(F.col("words").isNotNull(), _places(F.col("text"), F.col("words"), F.col("base"))).otherwise(no_spans())
    return rows.join(per_text, "row", "left").select("doc_id", "base", placed.alias("terms"))


def digest(found: DataFrame, kinds: list[str]) -> DataFrame:
    """Counts per kind, a hash of the listed pattern spans, and all spans as text."""
    return found.select(
        "doc_id",
        *[number_of(F.col("base"), kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat("base", "terms")).alias("spans"),
    )
