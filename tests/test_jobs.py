"""Jobs on small tables written by the tests, plus the laws the jobs promise."""

import datetime as dt
import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakeshape.plans import actors, harvest, names, sales_report, shop
from lakeshape.sources import writers
from lakeshape.streaming import incremental


def write_table(spark, rows, schema, name, root=None):
    root = root or tempfile.mkdtemp(prefix="lakeshape-tables-")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root


def test_parse_actor_lines_edge_rows(spark):
    # made-up actor file: quoted commas, doubled quotes, padding, n/a
    lines = [
        "Actor,Total Gross,Number of Movies,Average per Movie,#1 Movie,Gross",
        '"Smith, Jr.", 100.5 ,n/a, 10.0 ,"Say ""Hi"", Part 2", 7.25',
        "Plain Name,1,2,3,Film,4",
        "Short Row,5",
        "",
    ]
    root = write_table(spark, [("a.csv", i + 1, t) for i, t in enumerate(lines)], "file_name string, line_no int, line string", "actor_lines")
    rows = {r.line_no: r for r in actors.parse_actor_lines(spark, root).collect()}
    assert set(rows) == {2, 3, 4, 5}
    r = rows[2]
    assert (r.actor, r.total_gross, r.movies, r.average, r.top_movie, r.gross) == ("Smith, Jr.", 100.5, None, 10.0, 'Say "Hi", Part 2', 7.25)
    assert (rows[4].actor, rows[4].total_gross, rows[4].movies, rows[4].gross) == ("Short Row", 5.0, None, None)
    best = actors.busiest_actor(spark, root).collect()
    assert [(b.actor, b.movies) for b in best] == [("Plain Name", 2)]


def test_actors_by_gross_keeps_input_order_on_ties(spark):
    lines = ["header", "B,20,1,1,F,1", "A,10,1,1,F,1", "C,20,1,1,F,1", "D,n/a,1,1,F,1"]
    root = write_table(spark, [("f.csv", i + 1, t) for i, t in enumerate(lines)], "file_name string, line_no int, line string", "actor_lines")
    out = [(r.position, r.actor, r.line) for r in actors.actors_by_gross(spark, root).orderBy("position").collect()]
    assert out == [(1, "B", "B - 20.00"), (2, "C", "C - 20.00"), (3, "A", "A - 10.00"), (4, "D", "D - ")]


def _registry_root(spark, header=None):
    header = header or " PRODUCT_TYPE ;PRODUCT_NAME;REGISTRATION_NUMBER ;PROCESS_NUMBER;REGISTRATION_EXPIRY;THERAPEUTIC_CLASS; REGISTRATION_STATUS"
    # made-up registry lines in Latin-1
    lines = [
        header,
        "MEDICAMENTO;MELEBU ½ DOSE;1;p;19/08/2026;ANTIÁCIDOS;VÁLIDO",
        "MEDICAMENTO;MELEBU ½ DOSE;1;p;19/08/2026;ANTIÁCIDOS;VÁLIDO",
        "FITOTERÁPICO;NOPUBO GRÖßE XL;2;p;2021-09-08;;\tVALIDO ",
        "A;B;3;p;01/01/2020;C;valido",
        "A;B;4;p;01/01/2020;C;VALIDO;extra;fields",
        "A;SHORT",
    ]
    rows = [("r.csv", i + 1, t.encode("latin-1")) for i, t in enumerate(lines)]
    return write_table(spark, rows, "file_name string, line_no int, raw binary", "registry_lines")


def _page(n, ids, total=5):
    return json.dumps({"page": n, "results": [{"id": i, "title": f"Film {i}", "original_title": f"Film {i}", "release_date": "2001-01-01", "genre_ids": [16]} for i in ids], "total_pages": total})


def test_harvest_stops_at_first_bad_page_and_enriches(spark):
    t = dt.datetime(2024, 5, 25, 10, 0, 0)
    rows = [
        (1, 9, "discover/movie", "g", 1, 200, t, _page(1, [10, 11])),
        (2, 9, "discover/movie", "g", 2, 200, t, _page(2, [11, 12])),  # id 11 repeats on page 2
        (3, 9, "discover/movie", "g", 3, 200, t, json.dumps({"page": 3, "results": []})),  # empty page stops
        (4, 9, "discover/movie", "g", 4, 200, t, _page(4, [13])),
        (5, 9, "discover/tv", "g", 1, 500, t, None),  # failed first page: nothing read
        (6, 9, "discover/tv", "g", 2, 200, t, _page(2, [20])),
        (7, 9, "movie", "10", None, 200, t, json.dumps({"id": 10, "budget": 5, "revenue": 3000000000})),
        (8, 9, "movie", "12", None, 404, t, None),
        (9, 9, "search/movie", "query=film 1", 1, 200, t + dt.timedelta(seconds=1), _page(1, [10, 14])),
    ]
    root = write_table(
        spark, rows,
        "response_id bigint, run_id bigint, feed string, request string, page int, http_status int, fetched_at timestamp_ntz, body string",
        "api_responses",
    )
    got = {(r.feed, r.id): r for r in harvest.harvest_catalog(spark, root).collect()}
    assert set(got) == {("discover/movie", 10), ("discover/movie", 11), ("discover/movie", 12), ("search/movie", 10), ("search/movie", 14)}
    assert (got[("discover/movie", 10)].budget, got[("discover/movie", 10)].revenue) == (5, 3000000000)
    assert got[("discover/movie", 12)].budget is None
    assert got[("discover/movie", 10)].ingest_date == dt.date(2024, 5, 25)
    movies = harvest.promote_api_movies(spark, root)
    assert movies.where(F.col("id") == 12).collect()[0].budget == 0
    chunks = harvest.land_json_chunks(spark, root).collect()
    assert sum(c.record_count for c in chunks) == len(got)


def test_json_chunks_never_drop_records(spark, tmp_out):
    records = spark.range(0, 250).select(F.lit(1).alias("run_id"), F.lit("f").alias("feed"), F.col("id"), F.lit("2024-01-01").alias("ingest_date"))
    chunks = harvest.json_chunks(records, 100)
    counts = sorted((r.chunk_no, r["count"]) for r in chunks.groupBy("chunk_no").count().collect())
    assert counts == [(1, 100), (2, 100), (3, 50)]
    manifest = writers.write_json_arrays(
        chunks.withColumn("part", F.lit(0)), tmp_out, ["run_id", "feed", "chunk_no", "part"], F.col("ingest_date"), ["chunk_no", "part"]
    )
    assert sum(r.record_count for r in manifest.collect()) == 250
    files = glob.glob(f"{tmp_out}/**/*.txt", recursive=True)
    ids = sorted(x["id"] for f in files for x in json.load(open(f)))
    assert ids == list(range(250))


def test_people_generation_and_both_interfaces(spark, root):
    people = names.generate_people_table(spark, root, n=200_000, seed=40)
    assert people.count() == 200_000
    assert people.select("person_id").distinct().count() == 200_000
    stats = people.agg(F.min("birth_year"), F.max("birth_year"), F.countDistinct("country"), F.countDistinct("education")).collect()[0]
    assert tuple(stats) == (1945, 2010, 13, 3)
    assert names.born_since_df(people).exceptAll(names.born_since_sql(people)).count() == 0
    assert names.born_since_sql(people).exceptAll(names.born_since_df(people)).count() == 0
    assert names.cohort_size_df(people).collect() == names.cohort_size_sql(people).collect()
    again = names.generate_people_table(spark, root, n=200_000, seed=40)
    assert people.exceptAll(again).count() == 0


def test_generation_labels(spark):
    people = spark.createDataFrame([(1, "X", 1944, "c"), (2, "Y", 2016, "c"), (3, "Z", 1980, "c")], "person_id long, name string, birth_year int, country string")
    got = {(r.generation, r.people) for r in names.population_by_generation_df(people).collect()}
    assert got == {("Baby Boomers", 1), (None, 1), ("Millennials", 1)}


SALES_ROWS_SCHEMA = incremental.SALES_SCHEMA


def _sales(spark, root):
    return spark.read.parquet(f"{root}/shop_sales.parquet")


def test_incremental_snapshot_and_report_survive_restarts(spark, root):
    feed = _sales(spark, root)
    days = sorted(r[0] for r in feed.select(F.to_date("loaded_at")).distinct().collect())
    cut1, cut2 = days[len(days) // 3], days[2 * len(days) // 3]
    src = tempfile.mkdtemp(prefix="lakeshape-arrivals-")
    archive, ckpt = f"{src}-archive", f"{src}-ckpt"
    history, rckpt = f"{src}-history", f"{src}-rckpt"
    parts = [
        feed.where(F.to_date("loaded_at") < cut1),
        feed.where((F.to_date("loaded_at") >= cut1) & (F.to_date("loaded_at") < cut2)),
        feed.where(F.to_date("loaded_at") >= cut2),
    ]
    for i, part in enumerate(parts):
        part.coalesce(2).write.mode("overwrite").parquet(f"{src}/arrival_{i}")
        incremental.run_snapshot(spark, f"{src}/arrival_*", archive, ckpt, max_files_per_trigger=1)
        incremental.run_report(spark, f"{src}/arrival_*", history, rckpt, max_files_per_trigger=1)
    # a rerun with nothing new changes nothing
    incremental.run_snapshot(spark, f"{src}/arrival_*", archive, ckpt)
    incremental.run_report(spark, f"{src}/arrival_*", history, rckpt)
    snap = incremental.read_snapshot(spark, archive).drop("snapshot_day")
    assert snap.count() == feed.count()
    assert snap.exceptAll(feed).count() == 0 and feed.exceptAll(snap).count() == 0
    batch = sales_report.daily_summary(feed)
    inc = incremental.read_report(spark, history)
    assert inc.exceptAll(batch).count() == 0 and batch.exceptAll(inc).count() == 0


def test_sales_report_run_writes_snapshot_history_and_replaces_same_minute(spark, root, tmp_out):
    at = dt.datetime(2024, 3, 4, 15, 27, 10)
    res = sales_report.run_sales_report(spark, root, tmp_out, at=at)
    sales_report.run_sales_report(spark, root, tmp_out, at=at.replace(second=40))
    snaps = spark.read.parquet(f"{tmp_out}/snapshots")
    assert snaps.select("snapshot_at").distinct().count() == 1
    assert snaps.count() == _sales(spark, root).count()
    hist = spark.read.parquet(res["history"]).collect()
    assert len(hist) == 1 and hist[0].report.count("\n") >= 1


def test_export_and_partitioned_writers(spark, tmp_out):
    df = spark.createDataFrame([(1, " a "), (2, "b")], "rank int, name string")
    assert writers.export_csv(df, f"{tmp_out}/exp", sep=";", order=[F.col("rank")], single_file=True)
    text = open(glob.glob(f"{tmp_out}/exp/*.csv")[0], encoding="utf-8").read()
    assert text == "rank;name\n1; a \n2;b\n"
    assert not writers.export_csv(df.limit(0), f"{tmp_out}/empty")
    assert not os.path.exists(f"{tmp_out}/empty")
    day1 = spark.createDataFrame([(1, 2024, 1)], "v int, y int, d int")
    day2 = spark.createDataFrame([(2, 2024, 2)], "v int, y int, d int")
    writers.write_partitioned(day1, f"{tmp_out}/part", ["y", "d"])
    writers.write_partitioned(day2, f"{tmp_out}/part", ["y", "d"])
    writers.write_partitioned(day2.withColumn("v", F.lit(3)), f"{tmp_out}/part", ["y", "d"])
    assert sorted((r.v, r.d) for r in spark.read.parquet(f"{tmp_out}/part").collect()) == [(1, 1), (3, 2)]


def test_sales_current_is_order_independent(spark, root):
    feed = _sales(spark, root)
    once = shop.current_sales(feed)
    first_half, second_half = feed.randomSplit([0.5, 0.5], seed=3)
    stepwise = shop.current_sales(shop.current_sales(first_half).unionByName(second_half))
    assert once.exceptAll(stepwise).count() == 0 and stepwise.exceptAll(once).count() == 0
    assert shop.current_sales(once).exceptAll(once).count() == 0


def test_sales_upsert_is_order_independent_and_idempotent(spark, root, tmp_out):
    feed = _sales(spark, root)
    table = f"{tmp_out}/sales_current"
    late, early = feed.randomSplit([0.4, 0.6], seed=9)
    shop.upsert_sales(spark, table, late, buckets=8)
    shop.upsert_sales(spark, table, early, buckets=8)
    once = shop.upsert_sales(spark, table, early, buckets=8)
    expected = shop.current_sales(feed)
    rows = sorted(map(tuple, once.select(*expected.columns).collect()), key=str)
    assert rows == sorted(map(tuple, expected.collect()), key=str)
