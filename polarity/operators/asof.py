"""As-of lookup: the entry of a timeline that was the latest when something happened."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_until(times: list[int], moment: Column) -> Column:
    """How many of the ascending ``times`` are at or before ``moment``, by binary search within the row."""
    steps = [1 << k for k in reversed(range(len(times).bit_length()))]
    if not times:
        return F.lit(0)
    table = F.from_json(F.lit(str(times)), "array<bigint>")
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda n, step: F.when(F.get(table, n + step - 1) <= moment, n + step).otherwise(n))


def with_latest(rows: DataFrame, moment: str, entries: DataFrame, saved_at: str, id_col: str) -> DataFrame:
    """Add the id of the entry that was the latest at each row's ``moment``; NULL before the first entry.

    Of entries with equal times the highest id counts. ``entries`` has one row
    per id. Its times and ids come to the driver, so it must be a short
    timeline such as the versions of a model; the rows need no shuffle.
    """
    timeline = (entries.groupBy(F.unix_micros(saved_at).alias("t")).agg(F.max(id_col).alias("id"))
                .where("t is not null").orderBy("t").collect())
    place = count_until([row.t for row in timeline], F.unix_micros(moment))
    ids = F.from_json(F.lit(str([row.id for row in timeline])), "array<bigint>")
    return rows.withColumn(id_col, F.get(ids, place - 1))
