"""Find, list and replace stretches of text with Spark's own expressions.

A span is a struct ``kind, start, end, value``; positions count code points
from 0 and ``end`` is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def no_spans() -> Column:
    return F.array().cast(SPANS)


def span(kind: str, start: Column, end: Column, value: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), value.alias("value"))


def find(text: Column, pattern: str | Column, kind: str) -> Column:
    """All matches from left to right; each starts after the one before and the text between them."""
    pattern = F.lit(pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.slice(F.split(text, pattern, -1), 1, F.size(matches))
    steps = F.zip_with(between, matches, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    begin = F.struct(F.lit(0).alias("at"), no_spans().alias("found"))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + F.length(step["value"])
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(span(kind, start, end, step["value"]))).alias("found"))

    return F.when(F.size(matches) == 0, no_spans()).otherwise(F.aggregate(steps, begin, add, lambda done: done["found"]))


def in_order(spans: Column, kinds: list[str]) -> Column:
    """Spans by start, then by their kind's place in ``kinds``."""
    place = F.array(*map(F.lit, kinds))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(place, s["kind"]).alias("place"), s["end"].alias("end"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def number_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans the first counts."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def cut(so_far: Column, s: Column) -> Column:
        more = F.concat(so_far["done"], F.substring(text, so_far["at"] + 1, s["start"] - so_far["at"]), F.lit("["), s["kind"], F.lit("]"))
        return F.when(s["start"] >= so_far["at"], F.struct(s["end"].alias("at"), more.alias("done"))).otherwise(so_far)

    return F.aggregate(ordered, begin, cut, lambda end: F.concat(end["done"], F.substring(text, end["at"] + 1, F.length(text))))
