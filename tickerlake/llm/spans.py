"""Positions of pattern matches in texts, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


CHUNK = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """``array<struct<start, end, part>>`` of a pattern's leftmost non-overlapping matches.

    Positions count code points, the end excluded; ``part`` is the given group's
    text.  The text between two matches gives the distance between them.  Distances are
    added up in chunks, since each step of a sum copies the list it has so far.
    """
    regex = F.lit(pattern)
    pieces = F.zip_with(F.split(text, pattern, -1), F.zip_with(
        F.regexp_extract_all(text, regex, F.lit(0)), F.regexp_extract_all(text, regex, F.lit(group)),
        lambda whole, part: F.struct(F.char_length(whole).alias("size"), part.alias("part"))),
        lambda gap, match: F.struct(F.char_length(gap).alias("gap"), match["size"].alias("size"), match["part"].alias("part")))
    none = F.array().cast("array<struct<start:int,end:int,part:string>>")
    state = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(s: Column, m: Column) -> Column:
        start = s["at"] + m["gap"]
        end = start + F.coalesce(m["size"], F.lit(0))  # after the last match only text is left
        span = F.struct(start.alias("start"), end.alias("end"), m["part"].alias("part"))
        return F.struct(end.alias("at"), F.when(m["size"].isNull(), s["spans"])
                        .otherwise(F.concat(s["spans"], F.array(span))).alias("spans"))

    def in_chunks(all_pieces: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(all_pieces), F.lit(CHUNK))
        return F.transform(starts, lambda k: F.aggregate(F.slice(all_pieces, k, F.lit(CHUNK)), state, step))

    def shifted(chunks: Column) -> Column:
        sums = F.aggregate(chunks, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("before")),
                           lambda s, c: F.struct((s["at"] + c["at"]).alias("at"), F.concat(s["before"], F.array(s["at"])).alias("before")))
        move = lambda c, by: F.transform(c["spans"], lambda m: F.struct(
            (m["start"] + by).alias("start"), (m["end"] + by).alias("end"), m["part"].alias("part")))
        return F.flatten(F.zip_with(chunks, sums["before"], move))

    return let(let(pieces, in_chunks), shifted)


def blanked(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """The text with spaces in place of all matches whose group has ``least`` characters, so that positions stay."""
    regex = F.lit(pattern)
    matches = F.zip_with(F.regexp_extract_all(text, regex, F.lit(0)), F.regexp_extract_all(text, regex, F.lit(group)),
                         lambda whole, part: F.when(F.char_length(part) >= least, F.repeat(F.lit(" "), F.char_length(whole))).otherwise(whole))
    return F.array_join(F.zip_with(F.split(text, pattern, -1), matches, lambda gap, m: F.concat(gap, F.coalesce(m, F.lit("")))), "")
