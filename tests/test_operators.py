"""Operators on small frames built here, checked against brute force."""

import random
import statistics
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeshape.operators.aggregates import exact_median_summary, round_half_up_ratio, share_with_others, signed_balance
from lakeshape.operators.dedup import dedup_audit, first_per_key, insert_or_ignore, latest_per_key
from lakeshape.operators.joins import match_any_key, nearest_by_date
from lakeshape.operators.ranking import dense_number, top_k, top_n_per_group


def test_dense_number_equals_global_row_number(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["b", "a", "Á", "z", None]), rng.randint(0, 30)) for _ in range(400)]
    df = spark.createDataFrame(rows, "t string, d int").distinct().repartition(5)
    order = [F.col("t").asc_nulls_first(), F.col("d").asc()]
    got = dense_number(df, order, "n", buckets=4).collect()
    expected = df.withColumn("n", F.row_number().over(Window.orderBy(*order))).collect()
    assert {(r.t, r.d): r.n for r in got} == {(r.t, r.d): r.n for r in expected}
    assert sorted(r.n for r in got) == list(range(1, len(got) + 1))


def test_dense_number_on_empty_input(spark):
    df = spark.createDataFrame([], "t string")
    assert dense_number(df, [F.col("t")], "n").count() == 0


def test_match_any_key_equals_or_join(spark):
    rng = random.Random(3)
    words = ["x", " X ", "y", None, "z", "Y"]
    left = spark.createDataFrame([(i, rng.choice(words), rng.choice(words)) for i in range(40)], "lid int, a string, b string")
    right = spark.createDataFrame([(i, rng.choice(words), rng.choice(words)) for i in range(30)], "rid int, a string, b string")

    def norm(c):
        return F.lower(F.trim(c))

    got = match_any_key(left, right, "lid", "rid", [("a", "a", "on_a"), ("b", "b", "on_b")], normalize=norm)
    l, r = left.alias("l"), right.alias("r")
    cond_a = norm(F.col("l.a")) == norm(F.col("r.a"))
    cond_b = norm(F.col("l.b")) == norm(F.col("r.b"))
    brute = (
        l.join(r, cond_a | cond_b)
        .groupBy("l.lid", "r.rid")
        .agg(F.max(F.coalesce(cond_a, F.lit(False))).alias("on_a"), F.max(F.coalesce(cond_b, F.lit(False))).alias("on_b"))
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, brute.collect()))


def _brute_nearest(games, films, max_days):
    out = {}
    for key, fr, gd in games:
        best = None
        for ffr, fid, fd in films:
            if ffr != fr or gd is None or fd is None:
                continue
            gap = abs(gd - fd)
            cand = (gap, fd, fid)
            if gap <= max_days and (best is None or cand < best):
                best = cand
        out[key] = (best[2], best[0]) if best else (None, None)
    return out


def test_nearest_by_date_matches_brute_force(spark):
    import datetime as dt

    rng = random.Random(11)
    base = dt.date(2000, 1, 1)
    films = [(rng.randint(1, 3), i, rng.randint(0, 3000)) for i in range(60)]
    films += [(1, 100, 500), (1, 101, 500)]  # a date tie between two films
    films += [(4, 200, 1000), (4, 201, 1730), (5, 300, 100)]  # equal gaps of exactly 365 days; a lone film
    games = [(f"g{i}", rng.randint(1, 3), rng.randint(0, 3000)) for i in range(80)]
    games += [("tie", 1, 600), ("same_day", 1, 500), ("edge", 4, 1365), ("too_far", 5, 466), ("just_in", 5, 465)]
    fdf = spark.createDataFrame([(fr, fid, base + dt.timedelta(days=d)) for fr, fid, d in films], "fr int, fid int, fdate date")
    gdf = spark.createDataFrame([(k, fr, base + dt.timedelta(days=d)) for k, fr, d in games], "g string, fr int, gdate date")
    got = {r.g: (r.fid, r.days_apart) for r in nearest_by_date(gdf, fdf, ["fr"], "g", "gdate", "fid", "fdate", 365).collect()}
    expected = _brute_nearest(games, films, 365)
    assert got == expected


def test_exact_median_summary(spark):
    rng = random.Random(5)
    # key 1 is hot and has many distinct values, so it spans several ranges
    rows = [(rng.randint(1, 4), Decimal(rng.randint(1, 50)) / 4) for _ in range(300)] + [(9, None), (8, Decimal("2.50"))]
    rows += [(1, Decimal(rng.randint(1, 100000)) / 100) for _ in range(2000)]
    df = spark.createDataFrame(rows, "k int, v decimal(18,2)")
    got = {r.k: r for r in exact_median_summary(df, ["k"], "v", buckets=5).collect()}
    for k in {r[0] for r in rows if r[1] is not None}:
        vals = [float(v) for kk, v in rows if kk == k and v is not None]
        assert got[k]["count"] == len(vals)
        assert got[k]["median"] == statistics.median(vals)
        assert abs(got[k]["mean"] - statistics.mean(vals)) < 1e-9
    assert 9 not in got


def test_round_half_up_ratio(spark):
    df = spark.createDataFrame(
        [(Decimal("0.05"), 2), (Decimal("-0.05"), 2), (Decimal("10.00"), 3), (Decimal("1.00"), 0), (None, 4)],
        "n decimal(18,2), d bigint",
    )
    got = [r[0] for r in df.select(round_half_up_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [Decimal("0.03"), Decimal("-0.03"), Decimal("3.33"), None, None]


def test_share_with_others_keeps_exact_threshold(spark):
    counts = spark.createDataFrame([("a", 4), ("b", 3), ("c", 93)], "category string, apps bigint")
    got = {r.category: (r.apps, r.share) for r in share_with_others(counts, "category", "apps", 0.04).collect()}
    assert got["a"] == (4, 0.04)
    assert got["Others"][0] == 3
    assert abs(sum(s for _, s in got.values()) - 1.0) < 1e-12
    none_merged = share_with_others(spark.createDataFrame([("a", 1)], "category string, apps bigint"), "category", "apps", 0.04)
    assert {r.category: r.apps for r in none_merged.collect()} == {"a": 1, "Others": 0}


def test_signed_balance_example(spark):
    # debit 200, credit 300, credit 100 -> 200
    df = spark.createDataFrame([(1, 200.0, "D"), (1, 300.0, "C"), (1, 100.0, "C")], "acct int, amount double, kind string")
    row = signed_balance(df, ["acct"], "amount", "kind").collect()[0]
    assert (row.entries, row.balance) == (3, 200.0)


def test_first_and_latest_per_key(spark):
    df = spark.createDataFrame(
        [(1, 1, "a"), (1, 3, "c"), (1, 3, "c"), (None, 2, "n1"), (None, 5, "n2"), (2, 1, "x")], "k int, v int, s string"
    )
    latest = {(r.k, r.s) for r in latest_per_key(df, ["k"], "v").collect()}
    assert latest == {(1, "c"), (None, "n2"), (2, "x")}
    first = {(r.k, r.s) for r in first_per_key(df, ["k"], [F.col("v")]).collect()}
    assert first == {(1, "a"), (None, "n1"), (2, "x")}


def test_dedup_audit_law(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, None), (2, None), (None, "z")], "id int, s string")
    r = dedup_audit(df, "id").collect()[0]
    assert (r.rows_before, r.distinct_rows, r.current_rows) == (6, 4, 3)
    assert r.rows_before == r.current_rows + r.exact_repeats + r.superseded


def test_insert_or_ignore_is_idempotent(spark):
    target = spark.createDataFrame([(1, "old")], "k int, v string")
    incoming = spark.createDataFrame([(1, "new", 1), (2, "b", 5), (2, "a", 4)], "k int, v string, o int")
    fresh = insert_or_ignore(target, incoming, ["k"], [F.col("o")]).select("k", "v")
    assert [tuple(r) for r in fresh.collect()] == [(2, "a")]
    merged = target.unionByName(fresh)
    again = insert_or_ignore(merged, incoming, ["k"], [F.col("o")])
    assert again.count() == 0


def test_top_k_and_group_limit(spark):
    df = spark.createDataFrame([(g, v) for g in range(3) for v in range(10)], "g int, v int")
    top = top_k(df, [F.col("v").desc(), F.col("g")], 4).collect()
    assert [(r.rank, r.g, r.v) for r in top] == [(1, 0, 9), (2, 1, 9), (3, 2, 9), (4, 0, 8)]
    per = top_n_per_group(df, ["g"], [F.col("v").desc()], 2)
    assert sorted((r.g, r.v, r.rank) for r in per.collect()) == [(g, v, 10 - v) for g in range(3) for v in (8, 9)]
