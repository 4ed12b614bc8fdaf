"""Functional dependencies: which columns of a table determine which others."""

from __future__ import annotations

import json
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The second look at a set of columns takes one in this many of its values, the first one in its square.
FIRST_LOOK = 64
#: So many groups of rows that disagree are looked at again for each set of columns.
WITNESSES = 64


def functional_dependencies(df: DataFrame, most: int = 2, first_look: int = FIRST_LOOK) -> DataFrame:
    """Every minimal dependency with up to ``most`` determining columns.

    Returns ``determinants`` (names in alphabetical order, joined by commas;
    empty for a column with the same value in all rows) and ``dependent``.
    Columns determine another one if no two rows agree on all of them but differ
    in it; null equals null.  A dependency is minimal if it needs all its columns.

    The search goes level by level over the sets of columns and leaves out what
    smaller sets settle.  Looks at few whole groups of equal values refute most
    sets; only the others meet all rows, with one hash over all columns that
    they may determine.  Where that differs within a group, the group tells which
    columns to give up, and the set meets all rows again with the rest.
    Determining values are compared exactly, dependent ones by a 64-bit hash.
    """
    columns, found = df.columns, []
    cells = df.select(
        F.array(*(F.col(c).cast("string") for c in columns)).alias("cells"),
        F.array(*(F.xxhash64(c) for c in columns)).alias("hashes"),
    )
    for size in range(most + 1):
        open_sets = {}
        for chosen in combinations(range(len(columns)), size):
            settled = {dependent for smaller, dependent in found if smaller <= set(chosen)}
            left = set(range(len(columns))) - set(chosen) - settled
            # a set that determines one of its own columns says no more than a smaller one
            if left and not settled & set(chosen):
                open_sets[chosen] = left
        # without determining columns, all rows are one group
        for share in (first_look**2, first_look) if size else ():
            if open_sets:
                rows = _rows_by_set(cells, open_sets).where(F.pmod("spot", F.lit(share)) == 0)
                open_sets = _unrefuted(rows, open_sets)
        while open_sets:
            witnesses = _disagreeing_groups(_rows_by_set(cells, open_sets), open_sets)
            doubtful = {n for n, _ in witnesses}
            found += [(set(chosen), dependent) for n, (chosen, left) in enumerate(open_sets.items()) if n not in doubtful for dependent in left]
            if not witnesses:
                break
            groups = df.sparkSession.createDataFrame(witnesses, "n int, spot bigint")
            rows = _rows_by_set(cells, open_sets).join(F.broadcast(groups), ["n", "spot"], "left_semi")
            refuted = _unrefuted(rows, open_sets)
            open_sets = {chosen: refuted[chosen] for n, chosen in enumerate(open_sets) if n in doubtful and chosen in refuted}
    rows = [(",".join(sorted(columns[i] for i in chosen)), columns[dependent]) for chosen, dependent in found]
    return df.sparkSession.createDataFrame(rows, "determinants string, dependent string")


def _keys(open_sets: dict[tuple[int, ...], set[int]]) -> list[str]:
    return [f"key{k}" for k in range(len(next(iter(open_sets))))]


def _rows_by_set(cells: DataFrame, open_sets: dict[tuple[int, ...], set[int]]) -> DataFrame:
    """Each row once for each set: the set's number ``n``, the row's values in it and their hash ``spot``."""
    sets = [{"n": n, "chosen": chosen, "left": sorted(left)} for n, (chosen, left) in enumerate(open_sets.items())]
    numbered = F.from_json(F.lit(json.dumps(sets)), "array<struct<n: int, chosen: array<int>, left: array<int>>>")
    keys = _keys(open_sets)
    rows = cells.select("*", F.inline(numbered))
    rows = rows.select("n", "left", "hashes", *(F.col("cells")[F.col("chosen")[k]].alias(key) for k, key in enumerate(keys)))
    return rows.withColumn("spot", F.xxhash64(F.lit(0), *keys))


def _unrefuted(rows: DataFrame, open_sets: dict[tuple[int, ...], set[int]]) -> dict[tuple[int, ...], set[int]]:
    """The sets and dependents without two rows that speak against them, among the groups in ``rows``."""
    dependents = sorted(set().union(*open_sets.values()))
    hashes = {i: F.col("hashes")[i] for i in dependents}
    groups = rows.groupBy("n", *_keys(open_sets)).agg(*(F.min(h).eqNullSafe(F.max(h)).alias(f"same{i}") for i, h in hashes.items()))
    agree = groups.groupBy("n").agg(*(F.bool_and(f"same{i}") for i in dependents))
    # one row for each set of columns at most
    refuted = {n: {i for i, same in zip(dependents, flags) if not same} for n, *flags in agree.collect()}
    left = {chosen: open_sets[chosen] - refuted.get(n, set()) for n, chosen in enumerate(open_sets)}
    return {chosen: dependents for chosen, dependents in left.items() if dependents}


def _disagreeing_groups(rows: DataFrame, open_sets: dict[tuple[int, ...], set[int]]) -> list[tuple[int, int]]:
    """``n, spot`` of groups whose rows differ in an open dependent: some for each set that has any."""
    keys = _keys(open_sets)
    mark = F.xxhash64(F.transform("left", lambda i: F.col("hashes")[i]))
    groups = rows.select("n", *keys, mark.alias("mark")).groupBy("n", *keys).agg(F.min("mark").alias("low"), F.max("mark").alias("high"))
    spots = groups.where("low != high").select("n", F.xxhash64(F.lit(0), *keys).alias("spot"))
    return [(r.n, r.spot) for r in spots.groupBy("n", F.pmod("spot", F.lit(WITNESSES))).agg(F.min("spot").alias("spot")).collect()]
