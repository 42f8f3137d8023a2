"""Document fingerprints: bottom-k sketches of word-shingle hashes.

The sketch of a text holds the k smallest hashes of its shingles.  Sketches of
parts merge into the sketch of the whole, and two sketches estimate how much
their texts resemble, how much of one lies in the other, and how many distinct
shingles there are.  All of it is built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadlake.session import staged

SIZE = 128
SHINGLE = 5
HASH_RANGE = float(1 << 31)
NO_ID = -(1 << 63)


def sketch(text: Column, shingle: int = SHINGLE, size: int = SIZE) -> Column:
    """Rising array of the ``size`` smallest 31-bit hashes of the text's word shingles.

    A text with fewer words than a shingle is one shingle; null and empty texts
    have none.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def of(hashed: Column) -> Column:
        def at(first: Column) -> Column:
            return F.xxhash64(*[F.get(hashed, (first + k).cast("int")) for k in range(shingle)])

        starts = F.sequence(F.lit(0), F.greatest(F.size(hashed) - shingle, F.lit(0)))
        short = F.shiftrightunsigned
        return F.when(F.size(hashed) == 0, F.array().cast("array<int>")).otherwise(F.transform(starts, lambda i: short(at(i), 33).cast("int")))

    # A one-element array binds the word hashes, so that they are computed once.
    hashes = F.get(F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), of), F.lit(0))
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def as_text(own: Column) -> Column:
    """The sketch as eight hex digits per hash."""
    return F.array_join(F.transform(own, lambda h: F.lower(F.lpad(F.hex(h), 8, "0"))), "")


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """Sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles, 0 to 1; two empty texts are alike."""
    both = merged(a, b, size)
    common = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(common / F.size(both))


def distinct_shingles(own: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    return F.when(F.size(own) < size, F.size(own).cast("double")).otherwise((size - 1) * HASH_RANGE / (F.array_max(own) + 1))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too."""
    common = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def merge_parts(parts: DataFrame, key: str, column: str = "sketch", size: int = SIZE) -> DataFrame:
    """One sketch per ``key`` from the sketches of its parts; ranks cut each task's rows before the shuffle."""
    hashes = parts.select(key, F.explode(column).alias("h")).distinct()
    kept = hashes.withColumn("n", F.row_number().over(Window.partitionBy(key).orderBy("h"))).filter(F.col("n") <= size)
    return kept.groupBy(key).agg(F.sort_array(F.collect_list("h")).alias(column))


def _neighbours(ids: DataFrame) -> DataFrame:
    """``id, larger, half_of_larger``: the next larger id of each (after the largest: the smallest)."""
    ranged = staged(ids.repartitionByRange("id").select(F.spark_partition_id().alias("part"), "id", "half"), "id-order")
    ends = ranged.groupBy("part").agg(F.min(F.struct("id", "half")).alias("first"))
    head = ends.agg(F.min("first").alias("first")).first()["first"]
    smallest = F.struct(F.lit(head["id"]).alias("id"), F.lit(head["half"]).alias("half")) if head else F.lit(None)
    over_parts = ends.select("part", F.lead("first").over(Window.orderBy("part")).alias("following"))
    after = F.lead(F.struct("id", "half")).over(Window.partitionBy("part").orderBy("id"))
    found = ranged.select("part", "id", after.alias("after")).join(over_parts, "part").select("id", F.coalesce("after", "following", smallest).alias("after"))
    return found.select("id", F.col("after.id").alias("larger"), F.col("after.half").alias("half_of_larger"))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, and a copy whose second half the next document's beginning replaces.

    The next document has the next smaller id; after the smallest comes the
    largest.  Returns ``doc_id``, ``n_chars``, ``edited`` (text), ``sketch``,
    ``edited_sketch``, and ``next_sketch``.  Null texts are empty, a null id is
    the smallest; rows that share an id share the next document, for which the
    first of its texts by value stands.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    own = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), text.alias("text"), sketch(text).alias("sketch"))
    own = own.repartition("id")  # one shuffle of the texts serves both joins
    half = F.floor(F.length(text) / 2).cast("int")
    ids = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), half.alias("half")).groupBy("id").agg(F.max("half").alias("half"))
    sent = own.join(_neighbours(ids), "id").select(
        F.col("larger").alias("id"), F.struct(F.expr("substring(text, 1, half_of_larger)").alias("beginning"), F.col("sketch").alias("next_sketch")).alias("next")
    )
    received = own.join(sent.groupBy("id").agg(F.min("next").alias("next")), "id")
    n, cut = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next.beginning", F.lit(1), cut))
    done = received.select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), n.cast("long").alias("n_chars"), edited.alias("edited"), "sketch", "next.next_sketch")
    return done.withColumn("edited_sketch", sketch(F.col("edited")))
