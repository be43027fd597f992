"""Positions of all matches of regular expressions, with built-in functions only.

Positions are code points, ends exclusive.  The patterns given here must not
match empty strings.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK = 256


def starts(lengths: Column) -> Column:
    """Start offset of each piece from the array of piece lengths.

    Running totals are kept per block of 256 pieces, so that an array of n
    pieces costs far fewer than n * n steps.
    """
    total = lambda values: F.aggregate(values, F.lit(0), lambda a, v: a + v)

    def placed(blocks: Column, totals: Column) -> Column:
        return F.flatten(F.transform(blocks, lambda block, b: _running(block, total(F.slice(totals, 1, b)))))

    last = lambda lengths: F.greatest(F.lit(0), F.floor((F.size(lengths) - 1) / _BLOCK).cast("int"))
    cut = lambda lengths: F.transform(F.sequence(F.lit(0), last(lengths)), lambda b: F.slice(lengths, b * _BLOCK + 1, _BLOCK))
    return _let(_let(lengths, cut), lambda blocks: _let(F.transform(blocks, total), lambda totals: placed(blocks, totals)))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), lambda v: body(v)), 1)


def _running(block: Column, offset: Column) -> Column:
    return F.aggregate(
        block,
        F.struct(offset.alias("next"), F.array().cast("array<int>").alias("out")),
        lambda a, v: F.struct((a["next"] + v).alias("next"), F.concat(a["out"], F.array(a["next"])).alias("out")),
        lambda a: a["out"],
    )


def with_matches(rows: DataFrame, text: str, patterns: Mapping[str, str], only: Mapping[str, Column] | None = None) -> DataFrame:
    """Add one column per name of ``patterns``: an array of (start, end, value).

    ``only`` may give a cheap condition without which a pattern cannot match.
    The steps are separate projections, so each text is searched once for the
    values and, if there are any, once more for the gaps between them.
    """
    only = only or {}
    none = F.array().cast("array<string>")
    found = rows.select(
        "*",
        *[
            F.when(only.get(k, F.lit(True)), F.regexp_extract_all(F.col(text), F.lit(p), F.lit(0))).otherwise(none).alias(f"{k}_values")
            for k, p in patterns.items()
        ],
    )
    gaps = lambda k, p: F.when(F.size(f"{k}_values") > 0, F.transform(F.split(F.col(text), p, -1), lambda gap: F.length(gap)))
    placed = found.select("*", *[gaps(k, p).alias(f"{k}_gaps") for k, p in patterns.items()])
    steps = lambda k: F.zip_with(f"{k}_values", F.slice(f"{k}_gaps", 1, F.size(f"{k}_values")), lambda v, gap: gap + F.length(v))
    placed = placed.select("*", *[F.when(F.size(f"{k}_values") > 0, starts(steps(k))).alias(f"{k}_starts") for k in patterns])
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def spans(k: str) -> Column:
        each = lambda x: F.struct(
            (x[f"{k}_starts"] + x[f"{k}_gaps"]).alias("start"),
            (x[f"{k}_starts"] + x[f"{k}_gaps"] + F.length(x[f"{k}_values"])).alias("end"),
            x[f"{k}_values"].alias("value"),
        )
        parts = F.arrays_zip(f"{k}_values", F.slice(f"{k}_gaps", 1, F.size(f"{k}_values")).alias(f"{k}_gaps"), f"{k}_starts")
        return F.when(F.size(f"{k}_values") > 0, F.transform(parts, each)).otherwise(none)

    return placed.select(*rows.columns, *[spans(k).alias(k) for k in patterns])


def labelled(kinds: Mapping[str, Column]) -> Column:
    """One array of (kind, start, end) from arrays of spans by kind, in their order."""
    return F.concat(
        *[
            F.transform(spans, lambda s: F.struct(F.lit(k).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
            for k, spans in kinds.items()
        ]
    )


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
