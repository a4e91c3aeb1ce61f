"""Locating matches of regular expressions in texts, as code-point positions, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,value:string>"


def located(text: Column, pattern: str, kind: str, valid: Callable[[Column], Column]) -> Column:
    """Array of :data:`SPAN` of the leftmost non-overlapping matches of ``pattern`` that are ``valid``.

    The pieces between matches give the positions: a match starts after all
    pieces and matches before it. ``pattern`` must not match an empty string.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(
        matches, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)),
        lambda m, gap: F.struct(m.alias("value"), F.length(gap).alias("gap")),
    )
    nothing = F.array().cast(f"array<{SPAN}>")

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + F.length(step["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), step["value"].alias("value"))
        return F.struct(
            end.alias("at"),
            F.when(valid(step["value"]), F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"),
        )

    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), nothing.alias("found")), add, lambda s: s["found"])
    return F.when(text.rlike(pattern), found).otherwise(nothing)


def digits(value: Column) -> Column:
    """The value without everything but 0-9."""
    return F.regexp_replace(value, "[^0-9]", "")


def in_order(spans: Column, kinds: Sequence[str]) -> Column:
    """Spans by start, then by the order of ``kinds``, then by end."""
    rank = F.create_map(*[x for i, k in enumerate(kinds) for x in (F.lit(k), F.lit(i))])
    keyed = F.transform(
        spans, lambda s: F.struct(s["start"].alias("a"), rank[s["kind"]].alias("b"), s["end"].alias("c"), s.alias("span"))
    )
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def digest_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def with_spans(docs: DataFrame, base: Sequence[Column], extra: Sequence[Column], kinds: Sequence[str]) -> DataFrame:
    """``docs`` with the ordered spans of ``base``, and of ``base`` and ``extra`` as ``spans``."""
    found = docs.withColumns({"base": F.concat(*base), "spans": F.concat(*extra)})
    return found.withColumns({
        "base": in_order(F.col("base"), kinds), "spans": in_order(F.concat("base", "spans"), kinds),
    })


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by ``[kind]``; overlapping spans are masked together under the first's kind.

    ``spans`` must be ordered by start.
    """
    def step(state: Column, s: Column) -> Column:
        before = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        gap = F.when(s["start"] >= state["at"], F.concat(before, F.lit("["), s["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["done"], gap).alias("done"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    return F.aggregate(spans, start, step, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
