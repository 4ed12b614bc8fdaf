"""Overlapping rentals, search terms, unified films and running revenue against brute force."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lakeshape.operators.joins import overlapping_pairs
from lakeshape.plans import catalog, harvest, refine, sales_report
from lakeshape.sources.tables import read_table
from lakeshape.streaming import incremental, revenue


@pytest.mark.parametrize("longest", [3, 5_000])
def test_overlapping_spans(spark, longest):
    draw = random.Random(longest)
    rows = [(draw.choice(["a", "a", "a", "b", None]), i, start := draw.randint(-2_000, 2_000), start + draw.randint(-1, draw.choice([2, longest]))) for i in range(300)]
    rows += [("a", 300, 7, 8), ("a", 301, 7, 8), ("a", 302, None, 9), ("b", 303, -8, 8), ("b", 304, 0, 16)]
    spans = spark.createDataFrame(rows, "car string, id int, start bigint, end bigint")
    real = [r for r in rows if None not in r and r[3] > r[2]]
    expected = Counter((x[0], x[1], y[1], min(x[3], y[3]) - max(x[2], y[2])) for x, y in combinations(real, 2) if x[0] == y[0] and x[2] < y[3] and y[2] < x[3])
    pairs = overlapping_pairs(spans, "car", "id")
    assert Counter(map(tuple, pairs.collect())) == expected
    assert "NestedLoop" not in pairs._jdf.queryExecution().toString()
    assert overlapping_pairs(spans.limit(0), "car", "id").count() == 0


def plain_yield(responses):
    """Counts by run and request, page after page."""
    latest, searches = {}, defaultdict(dict)
    for r in responses:
        if r["feed"] == "search/movie":
            searches[r["run_id"], r["request"]]
            if r["http_status"] == 200 and r["body"] is not None:
                key = (r["run_id"], r["request"], r["page"])
                latest[key] = max(latest.get(key, (r["fetched_at"], -1, "")), (r["fetched_at"], r["response_id"], r["body"]))
    pages, places = Counter(), defaultdict(dict)
    for run, request in searches:
        while results := json.loads(latest.get((run, request, pages[run, request] + 1), ("", 0, "{}"))[2]).get("results"):
            pages[run, request] += 1
            for at, item in enumerate(results):
                title, year = item.get("title"), (item.get("release_date") or "")[:4]
                if title and any(c.isascii() and c.isalpha() or c.isspace() for c in title) and request[6:].lower() in title.lower() and year and int(year) <= 2022:
                    places[run, item["id"]].setdefault(request, (pages[run, request], at, request))
    out = {}
    for run, request in searches:
        own = [p for (r, _), p in places.items() if r == run and request in p]
        out[run, request] = (request[6:], pages[run, request], len(own), sum(min(p.values())[2] == request for p in own), sum(len(p) == 1 for p in own))
    return out


def found(rows):
    return {(r.run_id, r.request): (r.term, r.pages, r.films, r.first_films, r.only_films) for r in rows}


def test_yield_of_stored_searches(spark, root):
    stored = [r.asDict() for r in read_table(spark, root, "search_responses").collect()]
    rows = harvest.search_term_yield(spark, root).collect()
    assert found(rows) == plain_yield(stored) and len(rows) == len(found(rows)) and sum(r.first_films for r in rows)


def test_yield_of_repeated_and_failed_pages(spark):
    film = lambda i, title="Cat and Dog", day="2001-01-01": {"id": i, "title": title, "release_date": day}
    answers = [
        ("cat", 1, 200, 1, [film(1), film(2), film(2), film(9, "Dog")]), ("cat", 2, 200, 1, [film(3)]), ("cat", 2, 200, 2, []), ("cat", 3, 200, 1, [film(4)]),
        ("dog", 1, 500, 3, None), ("dog", 1, 200, 1, [film(2), film(5, day="2023-01-01"), film(6)]), ("dog", 2, 200, 1, [film(1), film(7, day="")]),
        ("none", 1, 404, 1, None), ("late", 2, 200, 1, [film(8, "late")]), ("no page", None, 200, 1, [film(8, "no page")]),
    ]
    rows = [(i, 1, "search/movie", f"query={term}", page, status, dt.datetime(2024, 1, at), None if films is None else json.dumps({"results": films})) for i, (term, page, status, at, films) in enumerate(answers)]
    table = spark.createDataFrame(rows, "response_id int, run_id int, feed string, request string, page int, http_status int, fetched_at timestamp, body string")
    got = found(harvest.term_yield(table).collect())
    assert got == plain_yield([r.asDict() for r in table.collect()])
    assert got[1, "query=cat"] == ("cat", 1, 2, 1, 0) and got[1, "query=dog"] == ("dog", 2, 3, 2, 1) and got[1, "query=none"] == ("none", 0, 0, 0, 0)


def plain_films(records):
    """Join the sets of listings that share a name until none is left to join."""
    films, by_name = {r[:2]: {r[:2]} for r in records}, {}
    for source, film_id, year, *titles in records:
        for kind, title in enumerate(titles):
            name = (title or "").strip(" ").lower()
            if name and year is not None:
                other = by_name.setdefault((year, kind, name), (source, film_id))
                joined = films[other] | films[source, film_id]
                films.update(dict.fromkeys(joined, joined))
    return {(*one, min(f"{s}:{i}" for s, i in film), len(film)) for film in films.values() for one in film}


def test_films_joined_by_chains(spark):
    draw = random.Random(4)
    names = [None, "", " ", *(f"{a}{b}" for a in "abcdef" for b in ("x", "X ", " y", "z", "v", "w"))]
    records = [(draw.choice(["api", "csv"]), str(draw.randint(1, 60)), draw.choice([None, 2001, 2002]), draw.choice(names), draw.choice(names)) for _ in range(80)]
    table = spark.createDataFrame(records, "source string, film_id string, year int, title string, original_title string")
    for rows in (table, table.unionAll(table)):
        got = [tuple(r) for r in refine.same_films(rows).collect()]
        assert set(got) == plain_films(records) and len(got) == len(set(got))
    assert refine.same_films(table.limit(0)).count() == 0


def test_films_of_all_catalogues(spark, root):
    records = []
    for table in ("api_responses", "search_responses"):
        for r in read_table(spark, root, table).where("feed in ('discover/movie', 'search/movie') and http_status = 200 and body is not null").collect():
            for film in json.loads(r.body)["results"]:
                if 16 in (film.get("genre_ids") or []):
                    day = film.get("release_date") or ""
                    records.append(("api", str(film["id"]), int(day[:4]) if len(day) == 10 else None, film.get("title"), film.get("original_title")))
    records += [("csv", r.id, r.release_year, r.title, r.original_title) for r in catalog.promote_catalog_csv(spark, root).where("id is not null").collect()]
    assert {tuple(r) for r in refine.unify_films(spark, root).collect()} == plain_films(records)


def plain_revenue(rows):
    newest, sums = {}, {}
    for r in rows:
        if r["sale_id"] not in newest or newest[r["sale_id"]]["loaded_at"] < r["loaded_at"]:
            newest[r["sale_id"]] = r
    for r in newest.values():
        if r["status"] == "Concluído":
            sales, total = sums.get((r["sale_date"], r["state"]), (0, None))
            value = None if r["unit_price"] is None else r["quantity"] * r["unit_price"]
            sums[r["sale_date"], r["state"]] = (sales + 1, total if value is None else value + (total or 0))
    return sums


def test_revenue_follows_corrections(spark, root, tmp_out):
    feed = read_table(spark, root, "shop_sales")
    picked = feed.join(feed.groupBy("sale_id").agg(F.count("*").alias("n")).where("n > 1").limit(200), "sale_id").drop("n").unionAll(feed.limit(200))
    # made up for the test: all sales of one day and state are cancelled later
    gone = picked.where("status = 'Concluído'").select("sale_date", "state").limit(1)
    cancelled = picked.join(gone, ["sale_date", "state"]).select(picked.columns).withColumns({"status": F.lit("Cancelado"), "loaded_at": F.expr("loaded_at + interval 900 days")})
    rows = [r.asDict() for r in picked.unionAll(cancelled).collect()]
    random.Random(1).shuffle(rows)
    parts = [rows[:150], rows[150:170], rows[170:], rows[100:160]]
    paths = [f"{tmp_out}/{name}" for name in ("feed", "sales", "sums", "progress")]
    for i, part in enumerate(parts):
        spark.createDataFrame(part, incremental.SALES_SCHEMA).coalesce(2).write.mode("append").parquet(paths[0])
        revenue.run_revenue(spark, *paths, max_files_per_trigger=1, block=9_000)
        got = {(r.sale_date, r.state): (r.sales, r.revenue) for r in revenue.read_revenue(spark, paths[2]).collect()}
        assert got == plain_revenue([r for p in parts[: i + 1] for r in p])
    # from the start of the feed again, with its progress lost
    revenue.run_revenue(spark, *paths[:3], f"{tmp_out}/again", block=9_000)
    assert {(r.sale_date, r.state): (r.sales, r.revenue) for r in revenue.read_revenue(spark, paths[2]).collect()} == got


def test_revenue_of_the_whole_feed(spark, root):
    got = {(r.sale_date, r.state): (r.sales, r.revenue) for r in sales_report.incremental_revenue(spark, root).collect()}
    assert got == plain_revenue([r.asDict() for r in read_table(spark, root, "shop_sales").collect()])
