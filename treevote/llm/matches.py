"""Places of a pattern in a text as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MATCHES = "array<struct<start:int,end:int,value:string,before:string>>"


def find_all(text: Column, pattern: Column) -> Column:
    """Every match, leftmost first: start and end (code points, end exclusive), its text and the text since the last match."""
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values))
    pairs = F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("before"), value.alias("value")))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["before"])
        end = start + F.length(pair["value"])
        found = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), pair["before"].alias("before"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(found)).alias("found"))

    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.array().cast(_MATCHES).alias("found")), add, lambda state: state["found"])
