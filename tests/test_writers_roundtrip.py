"""Every writer job writes to a fresh folder and its output reads back equal
to the rows the matching query returns."""

import glob
import json
import os
import tempfile

from pyspark.sql import functions as F

from lakeshape.plans import actors, harvest, library, names, refine
from lakeshape.sources.writers import write_partitioned


def fresh():
    return tempfile.mkdtemp(prefix="lakeshape-rt-")


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def same_rows(a, b):
    """Equal as multisets of rows (compared on the driver: test-sized data)."""
    return sorted(map(tuple, a.collect()), key=_key) == sorted(map(tuple, b.select(*a.columns).collect()), key=_key)


def test_refined_zone_and_union_variant(spark, root):
    out = fresh()
    refine.write_refined(spark, root, out)
    fact = spark.read.parquet(f"{out}/film_fact")
    assert fact.count() == refine.refine_film_fact(spark, root).count()
    assert fact.select("film_no").distinct().count() == fact.count()
    assert same_rows(spark.read.parquet(f"{out}/games"), refine.game_dimension(spark, root))
    refine.write_refine_by_union(spark, root, out)
    films = spark.read.parquet(f"{out}/union/film_fact")
    assert films.count() == films.select("source", "source_id").distinct().count() > 0
    assert {f"release_year={r.release_year}" for r in films.select("release_year").dropna().distinct().collect()} <= set(os.listdir(f"{out}/union/film_fact"))


def test_names_json_by_sex_and_year(spark, root):
    out = fresh()
    names.write_names_json(spark, root, out)
    assert {"sex=F", "sex=M"} <= set(os.listdir(out))
    back = spark.read.json(out).select("name", "sex", F.col("year").cast("int"), F.col("total").cast("int"))
    assert same_rows(back, names.publish_names_json(spark, root))


def test_library_exports(spark, root):
    out = fresh()
    assert library.write_priciest_books_export(spark, root, f"{out}/priciest")
    lines = open(glob.glob(f"{out}/priciest/*.csv")[0], encoding="utf-8").read().splitlines()
    assert lines[0] == "rank;book_id;title;author;publisher;price" and len(lines) == 11
    assert [ln.split(";")[0] for ln in lines[1:]] == [str(i) for i in range(1, 11)]
    assert library.write_top_publishers_export(spark, root, f"{out}/publishers")
    lines = open(glob.glob(f"{out}/publishers/*.csv")[0], encoding="utf-8").read().splitlines()
    assert lines[0] == "rank|publisher_id|publisher|books" and len(lines) == 6


def test_actor_report_lines_in_order(spark, root):
    out = fresh()
    actors.write_actors_report(spark, root, out)
    text = [ln for f in sorted(glob.glob(f"{out}/part-*")) for ln in open(f, encoding="utf-8").read().splitlines()]
    expected = [r.line for r in actors.actors_by_gross(spark, root).orderBy("position").collect()]
    assert text == expected


def test_json_chunk_files_hold_every_record(spark, root):
    out = fresh()
    manifest = harvest.write_json_chunks(spark, root, out).collect()
    records = harvest.harvest_catalog(spark, root)
    assert sum(m.record_count for m in manifest) == records.count()
    assert max(m.record_count for m in manifest) <= 100
    files = glob.glob(f"{out}/filmapi/json_chunks/**/*.txt", recursive=True)
    landed = [rec for f in files for rec in json.load(open(f, encoding="utf-8"))]
    assert len(landed) == records.count()
    assert {(r["run_id"], r["feed"], r["id"]) for r in landed} == {
        (r.run_id, r.feed, r.id) for r in records.select("run_id", "feed", "id").collect()
    }


def test_json_chunk_files_stay_below_the_limit_and_keep_nulls(spark, root):
    out, limit = fresh(), 2_000
    harvest.write_json_chunks(spark, root, out, max_bytes=limit)
    texts = [open(f, encoding="utf-8").read().rstrip("\n") for f in glob.glob(f"{out}/filmapi/json_chunks/**/*.txt", recursive=True)]
    landed = [json.loads(t) for t in texts]
    records = harvest.harvest_catalog(spark, root)
    assert sum(map(len, landed)) == records.count()
    assert all(len(t.encode()) <= limit or len(rows) == 1 for t, rows in zip(texts, landed))
    assert all(set(row) == set(records.columns) for rows in landed for row in rows)


def test_trusted_api_keeps_other_days(spark, root):
    out = fresh()
    harvest.write_trusted_api(spark, root, out)
    n_movies = spark.read.parquet(f"{out}/api_movies").count()
    assert n_movies == harvest.promote_api_movies(spark, root).count()
    assert spark.read.parquet(f"{out}/api_series").count() == harvest.promote_api_series(spark, root).count()
    other = harvest.promote_api_movies(spark, root).limit(1).withColumn("ingest_day", F.lit(1)).withColumn("ingest_month", F.lit(1))
    write_partitioned(other, f"{out}/api_movies", ["ingest_year", "ingest_month", "ingest_day"])
    harvest.write_trusted_api(spark, root, out)
    assert spark.read.parquet(f"{out}/api_movies").count() == n_movies + 1
