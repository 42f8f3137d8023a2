"""Credentials in texts, told apart by where copies of them stand.

Patterns find assigned passwords and tokens, access keys and hex strings; long
mixed tokens are candidates besides.  A hash of each candidate is counted over
the whole corpus: one that several owners or many repositories hold is a copied
example, any other looks live.  Live mixed tokens are reported as spans too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadlake.llm.spans import find, in_order, listed, no_spans, number_of
from cadlake.session import staged

NAMES = r"(?i:password|passwd|secret|token|api_?key)"
ASSIGN = NAMES + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
TOKEN = r"[A-Za-z0-9_-]{24,}"
KINDS = ["assign", "access", "hex"]


def _assigned(value: Column) -> Column:
    return F.regexp_extract(value, ASSIGN, 1)


def pattern_spans(text: Column) -> Column:
    """Spans of the three kinds by start, then kind."""
    assign = F.when(text.rlike(NAMES), F.filter(find(text, ASSIGN, "assign"), lambda s: F.length(_assigned(s["value"])) >= 12)).otherwise(no_spans())
    access = F.when(F.contains(text, F.lit("AKIA")), find(text, ACCESS, "access")).otherwise(no_spans())
    order = lambda s: F.struct(s["start"], F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("place"), s["end"], s.alias("span"))
    sorted_ = F.array_sort(F.transform(F.concat(assign, access, find(text, HEX, "hex")), order))
    return F.transform(sorted_, lambda s: s["span"])


def _mixed_tokens(text: Column) -> Column:
    mixed = lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]")
    return F.when(text.rlike(TOKEN), F.filter(find(text, TOKEN, "token"), mixed)).otherwise(no_spans())


def find_secrets(docs: DataFrame, owner: str, examples_from: int = 3, repositories_from: int = 10) -> DataFrame:
    """``doc_id``, ``base`` spans, ``live`` token spans, ``n_live`` and ``n_example`` of every row.

    ``owner`` names the column that tells who a document belongs to (null is an
    owner of its own); each document is a repository.  A candidate held by
    ``examples_from`` or more owners, or in ``repositories_from`` or more
    repositories of whichever owners, is an example: a live key may be used in a
    few places of one owner, hardly in many.  Null and empty texts have no spans.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("row"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        pattern_spans(text).alias("base"), _mixed_tokens(text).alias("tokens"),
    )
    found = staged(rows, "secrets")
    secret = F.when(F.col("s.kind") == "assign", _assigned(F.col("s.value"))).otherwise(F.col("s.value"))
    candidates = found.select("doc_id", "row", "owner", F.explode(F.concat("base", "tokens")).alias("s")).withColumn("secret", F.xxhash64(secret))
    repositories = candidates.select("secret", "owner", "doc_id").distinct().groupBy("secret", "owner").agg(F.count("*").alias("repositories"))
    holders = repositories.groupBy("secret").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    is_live = (F.col("owners") < examples_from) & (F.col("repositories") < repositories_from)
    judged = candidates.join(holders, "secret").withColumn("is_live", is_live)
    per_row = judged.groupBy(F.coalesce("doc_id", F.lit(-1)).alias("_id"), F.col("row").alias("_row")).agg(
        F.sort_array(F.collect_set(F.when(F.col("is_live") & (F.col("s.kind") == "token"), F.col("s")))).alias("live"),
        F.size(F.collect_set(F.when(F.col("is_live"), F.col("secret")))).cast("long").alias("n_live"),
        F.size(F.collect_set(F.when(~F.col("is_live"), F.col("secret")))).cast("long").alias("n_example"),
    )
    same = (F.coalesce("doc_id", F.lit(-1)) == F.col("_id")) & (F.col("row") == F.col("_row"))
    zero = F.lit(0).cast("long")
    return found.join(per_row, same, "left").select(
        "doc_id", "base", F.coalesce("live", no_spans()).alias("live"), F.coalesce("n_live", zero).alias("n_live"), F.coalesce("n_example", zero).alias("n_example")
    )


def digest(found: DataFrame) -> DataFrame:
    """Counts per kind, a hash of the listed pattern spans, and all spans as text."""
    return found.select(
        "doc_id",
        *[number_of(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(in_order(F.concat("base", "live"), [*KINDS, "token"])).alias("spans"),
        "n_live",
        "n_example",
    )
