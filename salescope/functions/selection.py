"""Exact order statistics without sorting: the rows at given ranks of (value, id).

Quintile scores only need, per metric, the keys at four ranks. Each is found by
narrowing a range: one pass counts the rows in equal parts of every range, and
the part that holds the wanted rank becomes the next range, until its smallest
and largest value are the same. Among equal values the id is found the same way,
in whole numbers. A pass returns at most ``PARTS`` counts per rank, however many
rows there are and however many of them are tied; nothing is sorted or collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 1024


@dataclass
class _Search:
    """One wanted rank: ``low`` to ``high`` holds it, with ``below`` rows under the range."""

    key: Column
    among: Column
    rank: int
    whole: bool
    low: Any = None
    high: Any = None
    below: int = 0

    def part(self) -> Column:
        """Number of the equal part of the range that a row lies in."""
        if self.whole:  # ids may use the full range of a long
            step = (int(self.high) - int(self.low)) // PARTS + 1
            return F.floor((self.key.cast("decimal(20,0)") - F.lit(self.low).cast("decimal(20,0)")) / F.lit(step).cast("decimal(20,0)")
                           ).cast("int")
        width = self.high / PARTS - self.low / PARTS
        if width <= 0:  # the range is too narrow to divide
            return (self.key > F.lit(self.low)).cast("int")
        return F.least(F.floor((self.key / PARTS - F.lit(self.low / PARTS)) / F.lit(width) * PARTS), F.lit(PARTS - 1)).cast("int")


def _narrowed(df: DataFrame, searches: list[_Search]) -> list[_Search]:
    """Search all ranks together until each range is one value."""
    ends = df.agg(*[f(F.when(s.among, s.key)).alias(f"{n}{i}") for i, s in enumerate(searches) for n, f in (("a", F.min), ("b", F.max))]).first()
    for i, s in enumerate(searches):
        s.low, s.high = ends[f"a{i}"], ends[f"b{i}"]
        if s.low is None:
            raise ValueError("there is no row to rank")
    while open_ := [i for i, s in enumerate(searches) if s.low != s.high]:
        inside = [F.when(s.among & s.key.between(F.lit(s.low), F.lit(s.high)),
                         F.struct(F.lit(i).alias("i"), s.part().alias("part"), *[
                             (s.key if s.whole == whole else F.lit(None)).cast(kind).alias(name)
                             for name, whole, kind in (("id", True, "long"), ("value", False, "double"))]))
                  for i in open_ for s in (searches[i],)]
        counts = (df.select(F.explode(F.array_compact(F.array(*inside))).alias("r")).groupBy("r.i", "r.part")
                  .agg(F.count("*").alias("n"), *[f(F.col(f"r.{c}")).alias(f"{c}_{f.__name__}") for c in ("id", "value") for f in (F.min, F.max)]))
        found: dict[int, list] = {i: [] for i in open_}
        for row in counts.collect():
            found[row["i"]].append(row)
        for i in open_:
            s, name = searches[i], "id" if searches[i].whole else "value"
            for row in sorted(found[i], key=lambda r: r["part"]):
                s.low, s.high = row[f"{name}_min"], row[f"{name}_max"]
                if s.below + row["n"] >= s.rank:
                    break
                s.below += row["n"]
    return searches


def select_values(df: DataFrame, col: str, targets: Sequence[int]) -> list[tuple[float, int]]:
    """(value, rows strictly below it) at each 1-based rank of ``col``; nulls are not ranked."""
    value = F.col(col).cast("double")
    return [(s.low, s.below) for s in _narrowed(df, [_Search(value, value.isNotNull(), t, False) for t in targets])]


def smallest_keys(df: DataFrame, key: Column, classes: Sequence[tuple[Column, int]]) -> list[int]:
    """The whole-number ``key`` at each wanted 1-based rank among the rows that meet its condition."""
    return [s.low for s in _narrowed(df, [_Search(key, among, rank, True) for among, rank in classes])]


def order_statistics_many(df: DataFrame, targets: Mapping[str, Sequence[int]], id_col: str) -> dict[str, list]:
    """(value, id) keys at the given 1-based ranks of the order (value, id), for several columns.

    Ids are whole numbers.
    """
    wanted = [(c, F.col(c).cast("double"), t) for c, ranks in targets.items() for t in ranks]
    values = _narrowed(df, [_Search(v, v.isNotNull(), t, False) for _, v, t in wanted])
    ties = _narrowed(df, [_Search(F.col(id_col), v == F.lit(s.low), t - s.below, True) for (_, v, t), s in zip(wanted, values)])
    keys: dict[str, list] = {c: [] for c in targets}
    for (c, _, _), value, tie in zip(wanted, values, ties):
        keys[c].append((value.low, tie.low))
    return keys


def order_statistics(df: DataFrame, value_col: str, id_col: str, ranks: Sequence[int]) -> list[tuple]:
    """The (value, id) keys at the given 1-based ranks of the order (value, id)."""
    return order_statistics_many(df, {value_col: list(ranks)}, id_col)[value_col]


def rank_at_least(value: str, id_col: str, key: tuple) -> Column:
    """True for rows whose (value, id) is at or after ``key`` in the order."""
    v, i = key
    return ((F.col(value).cast("double") > F.lit(v))
            | ((F.col(value).cast("double") == F.lit(v)) & (F.col(id_col) >= F.lit(i))))
