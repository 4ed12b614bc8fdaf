"""File readers, the API harvester and archive landing on files written here."""

import datetime as dt
import io
import json
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from lakeshape.functions.arrays import distinct_map_values, sum_delimited, unnest_parallel
from lakeshape.operators import cleaning
from lakeshape.plans import harvest
from lakeshape.sources import api, archives
from lakeshape.sources.catalog import insert_select, register_external_table
from lakeshape.sources.tables import read_partition


def scratch():
    return tempfile.mkdtemp(prefix="lakeshape-src-")


def test_landing_the_same_run_again_stores_no_page_twice(spark):
    # replayed responses instead of a live API
    requests = spark.createDataFrame([(1, "discover/movie", ""), (1, "discover/tv", "")], "run_id bigint, feed string, request string")
    path = os.path.join(scratch(), "responses")
    for _ in range(2):
        pages = api.fetch_pages(requests, lambda feed, request, page: (200, '{"results": [1], "total_pages": 3}'))
        assert api.land_responses(spark, pages, path).count() == 6
    more = api.fetch_pages(requests.selectExpr("run_id + 1 as run_id", "feed", "request").limit(1), lambda *_: (500, None))
    assert api.land_responses(spark, more, path).count() == 7


def test_fetch_pages_stops_at_first_bad_page(spark):
    # replayed responses instead of a live API
    pages = {
        ("discover/movie", "g", 1): (200, json.dumps({"results": [{"id": 1}]})),
        ("discover/movie", "g", 2): (200, json.dumps({"results": []})),
        ("discover/movie", "g", 3): (200, json.dumps({"results": [{"id": 3}]})),
        ("discover/tv", "g", 1): (500, None),
    }

    def fetch(feed, request, page):
        return pages.get((feed, request, page), (404, None))

    reqs = spark.createDataFrame([(7, "discover/movie", "g"), (7, "discover/tv", "g"), (7, "discover/tv", "g")], "run_id long, feed string, request string")
    got = sorted((r.feed, r.page, r.http_status) for r in api.fetch_pages(reqs, fetch, max_pages=50).collect())
    assert got == [("discover/movie", 1, 200), ("discover/movie", 2, 200), ("discover/tv", 1, 500)]

    def detail(feed, request, page):
        return (200, json.dumps({"id": int(request), "budget": 1, "revenue": 2})) if request != "9" else (404, None)

    keys = spark.createDataFrame([(7, 1), (7, 1), (7, 9)], "run_id long, key long")
    det = sorted((r.request, r.http_status) for r in api.fetch_by_key(keys, detail, rate_per_second=1000.0, tasks=2).collect())
    assert det == [("1", 200), ("9", 404)]


def test_ingest_archives_routes_csv_members(spark):
    d = scratch()
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("dump/movies_01.csv", "id|title\n1|A\n")
        zf.writestr("dump/Series_01.CSV", "id|title\ns1|B\n")
        zf.writestr("dump/notes.txt", "free text\n")
        zf.writestr("dump/extras.csv", "id\n")
    with open(os.path.join(d, "a.zip"), "wb") as fh:
        fh.write(buf.getvalue())
    with zipfile.ZipFile(os.path.join(d, "empty.zip"), "w") as zf:
        zf.writestr("readme.md", "nothing")
    listed = spark.read.format("binaryFile").load(f"{d}/*.zip")
    lines = archives.ingest_archives(listed, [("movies", "movies"), ("series", "series")], "2024-11-06")
    routed = sorted((r.route, r.file_path, r.line_no, r.line) for r in lines.where(F.col("route").isNotNull()).collect())
    assert routed == [
        ("movies", "raw/local/csv/movies/2024/11/06/movies_01.csv", 1, "id|title"),
        ("movies", "raw/local/csv/movies/2024/11/06/movies_01.csv", 2, "1|A"),
        ("series", "raw/local/csv/series/2024/11/06/Series_01.CSV", 1, "id|title"),
        ("series", "raw/local/csv/series/2024/11/06/Series_01.CSV", 2, "s1|B"),
    ]
    skipped = sorted(r.member for r in archives.archive_manifest(lines).where(F.col("route").isNull()).collect())
    assert skipped == ["dump/extras.csv", "dump/notes.txt", "readme.md"]


def test_cleaning_operators(spark):
    df = spark.createDataFrame([(" 4.7", 1, None), ("x", None, 5), (None, 3, 2)], "n string, a int, b int")
    rows, rejects = cleaning.coerce_numeric(df, "n", "int")
    assert sorted((r.n is None, r.n) for r in rows.collect()) == [(False, 4), (True, None)]
    assert [r.n for r in rejects.collect()] == ["x"]
    assert cleaning.fill_nulls(df, {"a": 0}).where(F.col("a") == 0).count() == 1
    assert cleaning.drop_nulls(df, ["a", "b"]).count() == 1
    assert cleaning.clean_headers(df.toDF(" n ", "a ", " b")).columns == ["n", "a", "b"]
    assert cleaning.cast_columns(df, {"n": "int"}).collect()[1].n is None
    labels = df.select(cleaning.decode_values(F.col("a"), {1: "one"}, "other").alias("l")).collect()
    assert [r.l for r in labels] == ["one", "other", "other"]
    tags = spark.createDataFrame([("pixel paws and starbloom",), ("none",)], "t string").select(
        cleaning.tag_by_keywords(F.col("t"), [(1, "starbloom", "Starbloom"), (3, "pixel paws", "Pixel Paws")]).alias("x")
    ).collect()
    assert tags[0].x.id == 1 and tags[1].x is None
    u = cleaning.union_all({"a": df.select("a"), "b": df.select("b")})
    assert u.groupBy("source").count().count() == 2 and u.count() == 6
    aligned = cleaning.union_aligned([df.select("a"), df.select("a", "b")])
    assert aligned.columns == ["a", "b"] and aligned.count() == 5
    q = cleaning.sql_over_views(spark, {"t": df}, "SELECT count(*) AS c FROM t WHERE a IS NOT NULL")
    assert q.collect()[0].c == 2


def test_array_helpers(spark):
    df = spark.createDataFrame([("1, 2,x,3.5", [1, 2], ["a"], {"k": "v", "j": "v"})], "s string, x array<int>, y array<string>, m map<string,string>")
    assert df.select(sum_delimited(F.col("s"))).collect()[0][0] == 6.5
    exploded = unnest_parallel(df.select("x", "y"), ["x", "y"]).collect()
    assert [(r.idx, r.x, r.y) for r in exploded] == [(0, 1, "a"), (1, 2, None)]
    assert df.select(distinct_map_values(F.col("m"))).collect()[0][0] == ["v"]


def test_live_harvest_with_replayed_api(spark):
    # replayed API: two discover pages, an empty third page, details for two films
    def page(n, ids):
        return json.dumps({"page": n, "results": [{"id": i, "title": f"Film {i}", "genre_ids": [16], "release_date": "2001-01-01"} for i in ids]})

    replies = {
        ("discover/movie", "with_genres=16", 1): (200, page(1, [1, 2])),
        ("discover/movie", "with_genres=16", 2): (200, page(2, [2, 3])),
        ("discover/movie", "with_genres=16", 3): (200, page(3, [])),
        ("movie", "1", None): (200, json.dumps({"id": 1, "budget": 10, "revenue": 20})),
        ("movie", "3", None): (200, json.dumps({"id": 3, "budget": 0, "revenue": 5})),
    }

    def fetch(feed, request, page_no):
        return replies.get((feed, request, page_no), (404, None))

    reqs = spark.createDataFrame([(41, "discover/movie", "with_genres=16")], "run_id long, feed string, request string")
    records = harvest.harvest_live(spark, reqs, fetch, os.path.join(scratch(), "responses"), rate_per_second=1000.0)
    got = sorted((r.id, r.budget, r.revenue) for r in records.collect())
    assert got == [(1, 10, 20), (2, None, None), (3, 0, 5)]


def test_read_one_partition(spark):
    d = os.path.join(scratch(), "t")
    spark.createDataFrame([(1, 2024), (2, 2023)], "v int, year int").write.partitionBy("year").parquet(d)
    one = read_partition(spark, d, year=2024)
    assert [tuple(r) for r in one.collect()] == [(1, 2024)]
    assert "PartitionFilters: [isnotnull(year" in one._jdf.queryExecution().executedPlan().toString()


def test_live_game_search_feeds_release_dates(spark):
    # replayed search service
    results = {
        "Starbloom Quest": [("Starbloom Quest 2", 1500000000), ("Starbloom Quest", 1458000000), ("Starbloom Quest", None)],
        "Old Game": [("Old Game", 100)],  # 1970: out of the year range
    }
    terms = spark.createDataFrame([("Starbloom Quest",), ("Old Game",), ("Starbloom Quest",)], "term string")
    rows = harvest.search_games_live(terms, lambda t: results.get(t, []), rate_per_second=1000.0, tasks=2)
    got = [(r.game, r.release_date, r.game_name) for r in harvest.release_dates_from_search(rows).collect()]
    assert got == [("Starbloom Quest", dt.date(2017, 7, 14), "Starbloom Quest 2")]


def test_a_long_feed_is_read_to_its_end(spark):
    # made-up responses: sixty good pages, then an empty one that is never asked for
    def fetch(feed, request, page):
        return 200, json.dumps({"page": page, "results": [{"id": page}] if page <= 60 else [], "total_pages": 60})

    requests = spark.createDataFrame([(1, "discover/movie", "")], "run_id bigint, feed string, request string")
    assert sorted(r.page for r in api.fetch_pages(requests, fetch).collect()) == list(range(1, 61))


def test_table_names_are_not_taken_from_managed_tables(spark, tmp_out):
    frame = spark.range(3)
    for folder in ("one", "two"):
        insert_select(spark, frame, "moved_numbers", "id bigint", f"{tmp_out}/{folder}")
        assert spark.read.parquet(f"{tmp_out}/{folder}").count() == 3
    spark.sql("DROP TABLE moved_numbers")
    frame.write.saveAsTable("kept_numbers")
    with pytest.raises(ValueError):
        register_external_table(spark, "default", "kept_numbers", f"{tmp_out}/one")
    assert spark.table("kept_numbers").count() == 3
    spark.sql("DROP TABLE kept_numbers")
