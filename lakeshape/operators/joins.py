"""Join operators Spark lacks as a single primitive.

* :func:`match_any_key` - a join on "key A equal OR key B equal", written as
  one equi-join per key (no nested-loop join) and reduced to distinct id pairs.
* :func:`nearest_by_date` - an as-of join within a tolerance, written as a
  union plus running ``last(ignorenulls)`` windows over time buckets, so no
  group larger than one bucket of one key ever meets in a task and no pairs
  are enumerated.
* :func:`contained_names` - a join on "text contains name", written as an
  equi-join on each name's rarest run of letters.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshape.session import materialize


def match_any_key(
    left: DataFrame,
    right: DataFrame,
    left_id: str,
    right_id: str,
    keys: Sequence[tuple[str, str, str]],
    normalize: Callable[[Column], Column] = lambda c: c,
) -> DataFrame:
    """Distinct (left_id, right_id) pairs matching on any key.

    ``keys`` lists (left column, right column, flag name); the result has one
    boolean flag per key telling whether some matching row pair was equal on
    it.  NULL keys never match.  Each side is first reduced to distinct
    (id, key) rows, so repeated rows do not multiply the join.
    """
    parts = []
    flags = [flag for _, _, flag in keys]
    for lcol, rcol, flag in keys:
        lk = left.select(F.col(left_id).alias("__l"), normalize(F.col(lcol)).alias("__k")).where(F.col("__k").isNotNull()).distinct()
        rk = right.select(F.col(right_id).alias("__r"), normalize(F.col(rcol)).alias("__k")).where(F.col("__k").isNotNull()).distinct()
        pairs = lk.join(rk, on="__k", how="inner").select("__l", "__r")
        parts.append(pairs.select("__l", "__r", *[F.lit(f == flag).alias(f) for f in flags]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("__l", "__r").agg(*[F.max(f).alias(f) for f in flags]).select(
        F.col("__l").alias(left_id), F.col("__r").alias(right_id), *flags
    )


def _epoch_day(c: Column) -> Column:
    return F.datediff(c, F.lit("1970-01-01").cast("date"))


def nearest_by_date(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_key: str,
    left_date: str,
    right_id: str,
    right_date: str,
    max_days: int,
) -> DataFrame:
    """For each left row (unique ``left_key``), the right row with the same
    ``by`` values whose date is nearest, at most ``max_days`` away.  Ties go
    to the earlier right date, then the smaller ``right_id``.

    Time is cut into buckets ``max_days`` wide, so every candidate of a left
    row lies in its bucket or an adjacent one.  Each right row is copied into
    its bucket and both neighbours - a constant factor of three, never a
    pair expansion - and unioned with the left rows.  One shuffle on
    (by, bucket) feeds two running ``last(ignorenulls)`` windows, one over
    ascending dates (nearest right row at or before) and one over descending
    dates (nearest at or after); no group larger than three buckets of one
    key meets in a task.  Before that each side shrinks to one row per key and
    date, so a group has at most a few thousand rows however many share a
    date.  Returns left_key, right_id (NULL when none is close enough) and
    days_apart.
    """
    width = max(int(max_days), 1)
    by = list(by)
    asking = left.select(*by, F.col(left_key).alias("__lk"), _epoch_day(F.col(left_date)).alias("__d")).where(
        F.col("__d").isNotNull()
    )
    lrows = asking.select(*by, "__d").distinct()
    rrows = right.select(*by, F.col(right_id).alias("__rid"), _epoch_day(F.col(right_date)).alias("__d")).where(
        F.col("__d").isNotNull()
    )
    rrows = rrows.groupBy(*by, "__d").agg(F.min("__rid").alias("__rid"))
    b0 = F.floor(F.col("__d") / width)
    cand = F.struct(F.col("__d").alias("d"), F.col("__rid").alias("id"))
    films = rrows.select(
        *by,
        F.explode(F.array(b0 - 1, b0, b0 + 1)).alias("__b"),
        "__d",
        F.lit(0).alias("__kind"),
        cand.alias("__cand"),
    )
    games = lrows.select(
        *by, b0.alias("__b"), "__d", F.lit(1).alias("__kind"), F.lit(None).cast(films.schema["__cand"].dataType).alias("__cand")
    )
    both = films.unionByName(games)
    # right rows sort before left rows of the same date, and among equal
    # dates the smallest id comes last, so "last so far" is the wanted one
    tie = [F.col("__kind").asc(), F.col("__cand.id").desc()]
    running = (Window.unboundedPreceding, Window.currentRow)
    w_up = Window.partitionBy(*by, "__b").orderBy(F.col("__d").asc(), *tie).rowsBetween(*running)
    w_down = Window.partitionBy(*by, "__b").orderBy(F.col("__d").desc(), *tie).rowsBetween(*running)
    found = both.select(
        *by,
        "__d",
        "__kind",
        F.last("__cand", ignorenulls=True).over(w_up).alias("__bef"),
        F.last("__cand", ignorenulls=True).over(w_down).alias("__aft"),
    ).where(F.col("__kind") == 1)
    db = F.col("__d") - F.col("__bef.d")
    da = F.col("__aft.d") - F.col("__d")
    pick_before = F.col("__bef").isNotNull() & (F.col("__aft").isNull() | (db <= da))
    chosen_id = F.when(pick_before, F.col("__bef.id")).otherwise(F.col("__aft.id"))
    chosen_gap = F.when(pick_before, db).otherwise(da)
    ok = chosen_gap.isNotNull() & (chosen_gap <= max_days)
    near = found.select(
        *by, "__d", F.when(ok, chosen_id).alias(right_id), F.when(ok, chosen_gap).cast("int").alias("days_apart")
    )
    return asking.join(near, [*by, "__d"], "left").select(F.col("__lk").alias(left_key), right_id, "days_apart")


def _runs(text: Column, size: Column) -> Column:
    """All different runs of ``size`` characters in a text; none in a shorter one."""
    last = F.length(text) - size + 1
    starts = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda at: F.substring(text, at, size)))


def contained_names(texts: DataFrame, names: DataFrame, size: int = 3) -> DataFrame:
    """``text, name``: each distinct text with every name that it contains.

    ``texts`` and ``names`` have one column each; nulls and empty names match
    nothing.  Each name is looked up by the run of ``size`` letters (or all of a
    shorter name) that the fewest texts have, so common runs bring few texts to
    compare, and no text meets a name that shares nothing with it.
    """
    texts = materialize(texts.toDF("text").where(F.col("text").isNotNull()).distinct())
    names = materialize(names.toDF("name").where(F.length("name") > 0).distinct())
    length = F.least(F.length("name"), F.lit(size))
    # at most one row for each length up to ``size``
    lengths = [row[0] for row in names.select(length).distinct().collect()]
    wanted = names.select("name", F.explode(_runs(F.col("name"), length)).alias("run"))
    runs = F.flatten(F.array(*(_runs(F.col("text"), F.lit(n)) for n in lengths))) if lengths else F.array().cast("array<string>")
    found = texts.select("text", F.explode(runs).alias("run"))
    spread = found.join(wanted.select("run").distinct(), "run", "left_semi").groupBy("run").agg(F.count("*").alias("texts"))
    # a run that no text has rules its name out
    rarest = F.min(F.struct(F.coalesce("texts", F.lit(0)).alias("texts"), "run"))
    index = wanted.join(spread, "run", "left").groupBy("name").agg(rarest.alias("rarest")).where("rarest.texts > 0")
    pairs = found.join(index.select("name", F.col("rarest.run").alias("run")), "run")
    return pairs.where(F.contains("text", "name")).select("text", "name")


def overlapping_pairs(spans: DataFrame, group: str, key: str) -> DataFrame:
    """Pairs of spans of one group that overlap: ``group, a, b, overlap``, with ``a`` the smaller key.

    ``spans`` has whole numbers ``start`` and ``end`` beside ``group`` and a unique
    ``key``; those that don't end after they start are left out.  Of two
    overlapping spans, the later one starts inside the earlier one.  So each span
    is stored in the windows that it covers, of a width between one and two times its
    length, which are two at most, and looks for others in the one window of each width
    that holds its start.  A pair meets once, and a group with many spans is
    dealt out by time.
    """
    spans = spans.select(group, key, "start", "end").where(F.col("end") > F.col("start"))
    length = F.col("end") - F.col("start")
    # binary digits of the length: the window is wider than the span
    spans = spans.withColumn("digits", F.length(F.bin(length)))
    width = F.expr("shiftleft(1L, digits)")
    window = lambda at: F.floor(F.col(at) / width)
    stored = spans.select(group, "digits", F.explode(F.sequence(window("start"), F.floor((F.col("end") - 1) / width))).alias("window"), *(F.col(c).alias(f"first_{c}") for c in (key, "start", "end")))
    # at most 64 different widths
    widths = sorted(r[0] for r in spans.select("digits").distinct().collect())
    asking = spans.drop("digits").withColumn("digits", F.explode(F.array(*map(F.lit, widths)) if widths else F.lit(None).cast("array<int>")))
    asking = asking.withColumn("window", window("start"))
    pairs = asking.join(stored, [group, "digits", "window"])
    earlier = (F.col("first_start") < F.col("start")) | ((F.col("first_start") == F.col("start")) & (F.col(f"first_{key}") < F.col(key)))
    pairs = pairs.where(earlier & (F.col("first_end") > F.col("start")))
    return pairs.select(
        group,
        F.least(key, f"first_{key}").alias("a"),
        F.greatest(key, f"first_{key}").alias("b"),
        (F.least("end", "first_end") - F.col("start")).alias("overlap"),
    )
