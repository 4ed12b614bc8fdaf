"""Jobs without a SQL statement, against plain-Python restatements of their rules
run over the same tables (sf0.01 and the odd-rows copy)."""

import csv
import datetime as dt
import json
import math
import os
import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from lakeshape.plans import actors, catalog, dashboard, harvest, refine

ROOTS = ["sf0.01", "odd"]
GENRES = {28, 12, 16, 35, 80, 99, 18, 10751, 14, 36, 27, 10402, 9648, 10749, 878, 10770, 53, 10752, 37}
RULES = ["starbloom", "mechadon", "pixel paws", "kaiju kids", "moonrangers", "tidewalkers", "glimmerfox",
         "ironpetal", "cloudhopper", "runeblade", "quillmon", "zephyr squad"]


def rows(root, table):
    return pq.read_table(os.path.join(root, f"{table}.parquet")).to_pylist()


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same(got, expected):
    assert set(got) == set(expected)
    for k in expected:
        g, e = got[k], expected[k]
        assert all(close(x, y) for x, y in zip(g, e)), (k, g, e)


def py_float(t):
    t = t.strip(" ")
    return float(t) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", t) else None


def py_int(t):
    t = t.strip(" ")
    return int(t) if re.fullmatch(r"[+-]?\d+", t) else None


# ---------------------------------------------------------------- actors


def py_actor_rows(root):
    out = {}
    for r in rows(root, "actor_lines"):
        if r["line_no"] <= 1:
            continue
        fields = next(csv.reader([r["line"]], skipinitialspace=True)) if r["line"] else [""]
        fields = [f.strip(" ") for f in fields] + [None] * 6
        a, tg, mv, av, top, gr = fields[:6]
        out[(r["file_name"], r["line_no"])] = (
            a, None if tg is None else py_float(tg), None if mv is None else py_int(mv),
            None if av is None else py_float(av), top, None if gr is None else py_float(gr),
        )
    return out


@pytest.mark.parametrize("name", ROOTS)
def test_parse_actor_lines(spark, name):
    root = folder(name)
    got = {(r.file_name, r.line_no): tuple(r)[2:] for r in actors.parse_actor_lines(spark, root).collect()}
    same(got, py_actor_rows(root))


@pytest.mark.parametrize("name", ROOTS)
def test_actor_reports(spark, name):
    root = folder(name)
    parsed = sorted(py_actor_rows(root).items())
    with_movies = [(k, v) for k, v in parsed if v[2] is not None]
    best = sorted(with_movies, key=lambda kv: (-kv[1][2], kv[0]))[0]
    assert [tuple(r) for r in actors.busiest_actor(spark, root).collect()] == [(best[1][0], best[1][2])]
    gross = [v[5] for _, v in parsed if v[5] is not None]
    mean = round(sum(gross) / len(gross) + 1e-12, 2) if gross else 0.0
    assert math.isclose(actors.mean_top_gross(spark, root).collect()[0][0], mean)
    ranked = sorted(parsed, key=lambda kv: (kv[1][1] is None, -(kv[1][1] or 0), kv[0]))
    got = {r.position: (r.actor, r.total_gross) for r in actors.actors_by_gross(spark, root).collect()}
    assert got == {i + 1: (v[0], v[1]) for i, (_, v) in enumerate(ranked)}


# ---------------------------------------------------------------- registry


def py_fold(s):
    return unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii").strip()


def py_registry(root):
    accepted = {}
    for r in rows(root, "registry_lines"):
        if r["line_no"] <= 1:
            continue
        parts = r["raw"].decode("latin-1").split(";")
        if len(parts) > 7:
            continue
        parts = [p if p != "" else None for p in parts] + [None] * (7 - len(parts))
        accepted[(r["file_name"], r["line_no"])] = tuple(parts)
    return accepted


def py_clean(accepted):
    out = []
    for t in set(accepted.values()):
        f = [None if v is None else (py_fold(v) or None) for v in t]
        if f[6] != "VALIDO":
            continue
        m = re.fullmatch(r"(\d{2})/(\d{2})/(\d{4})", f[4] or "")
        try:
            exp = dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1))) if m else None
        except ValueError:
            exp = None
        slug = None if f[1] is None else f[1].lower().replace(" ", "_")
        out.append((f[0], f[1], f[2], f[3], exp, exp.year if exp else None, f[5], f[6], True, slug))
    return out


def _null_safe(t):
    return tuple((x is None, str(x)) for x in t)


# ---------------------------------------------------------------- catalogue


def _txt(v):
    return None if v is None or v == "" else v


def _num(v, parse):
    return None if v is None else parse(v)


def py_catalog(root):
    out = {}
    for r in rows(root, "catalog_csv_lines"):
        p = r["file_path"]
        if not (p.startswith("raw/local/csv/movies/") and p.endswith(".csv")) or r["line_no"] <= 1:
            continue
        f = r["line"].split("|") + [None] * 8
        y, m, d = re.search(r"/(\d{4})/(\d{2})/(\d{2})/[^/]*$", p).groups()
        out[(p, r["line_no"])] = (
            _txt(f[0]), _txt(f[1]), _txt(f[2]), _num(f[3], py_int), _num(f[4], py_int), _txt(f[5]),
            _num(f[6], py_float), _num(f[7], py_int), int(y), int(m), int(d),
        )
    return out


@pytest.mark.parametrize("name", ROOTS)
def test_catalog_jobs(spark, name):
    root = folder(name)
    expected = py_catalog(root)
    got = {(r.file_path, r.line_no): tuple(r)[2:] for r in catalog.read_catalog_csv(spark, root).collect()}
    assert set(got) == set(expected)
    for k, e in expected.items():
        g = got[k]
        assert g[:6] == e[:6] and g[7:] == e[7:], (k, g, e)
        assert (g[6] is None and e[6] is None) or math.isclose(g[6], e[6], rel_tol=1e-6)
    promoted = set()
    for v in expected.values():
        t = [None if x is None else (x.strip(" ") or None) if isinstance(x, str) else x for x in v[:8]]
        t[5] = None if t[5] is None else t[5].lower()
        if t[5] is not None and ("animation" in t[5] or "animação" in t[5]):
            promoted.add(tuple(t[:6]) + (None if t[6] is None else round(t[6], 4), t[7]))
    got_p = {tuple(r)[:6] + (None if r[6] is None else round(r[6], 4), r[7]) for r in catalog.promote_catalog_csv(spark, root).collect()}
    assert got_p == promoted


# ---------------------------------------------------------------- film API


def py_items(root):
    """Elements of every successful page of the paged feeds."""
    out = []
    for r in rows(root, "api_responses"):
        if r["feed"] not in ("discover/movie", "discover/tv", "search/movie") or r["http_status"] != 200 or r["body"] is None:
            continue
        doc = json.loads(r["body"])
        tv = r["feed"] == "discover/tv"
        for pos, it in enumerate(doc.get("results") or []):
            g = it.get
            title = g("name") if tv else g("title")
            out.append({
                "response_id": r["response_id"], "run_id": r["run_id"], "feed": r["feed"], "request": r["request"],
                "page": r["page"], "position": pos, "id": g("id"),
                "title": None if title is None else str(title),
                "original_title": None if (g("original_name") if tv else g("original_title")) is None else str(g("original_name") if tv else g("original_title")),
                "release_date": g("first_air_date") if tv else g("release_date"),
                "popularity": g("popularity"), "genre_ids": g("genre_ids"), "overview": g("overview"),
                "content_type": "tv" if tv else "movie",
            })
    return out


def py_harvest(root):
    resp = rows(root, "api_responses")
    pages = {}
    for r in resp:
        if r["feed"] in ("discover/movie", "discover/tv", "search/movie") and r["page"] is not None:
            ok = r["http_status"] == 200 and r["body"] is not None and len(json.loads(r["body"]).get("results") or []) > 0
            key = (r["run_id"], r["feed"], r["request"])
            pages.setdefault(key, {})[r["page"]] = pages.setdefault(key, {}).get(r["page"], False) or ok
    kept = set()
    for key, pg in pages.items():
        p = 1
        while pg.get(p):
            kept.add(key + (p,))
            p += 1
    first = {}
    for it in py_items(root):
        if (it["run_id"], it["feed"], it["request"], it["page"]) not in kept:
            continue
        t = it["title"]
        if t is None or not re.search(r"[A-Za-z\s]", t):
            continue
        if it["feed"] == "search/movie":
            term = it["request"].split("query=", 1)[1]
            rd = it["release_date"] or ""
            m = re.match(r"(\d{4})", rd)
            if term.lower() not in t.lower() or rd == "" or not m or int(m.group(1)) > 2022:
                continue
        k = (it["run_id"], it["feed"], it["id"])
        if k not in first or (it["page"], it["position"]) < (first[k]["page"], first[k]["position"]):
            first[k] = it
    details = {}
    for r in resp:
        if r["feed"] == "movie" and r["http_status"] == 200:
            k = (r["run_id"], r["request"])
            if k not in details or r["fetched_at"] > details[k][0]:
                details[k] = (r["fetched_at"], r["body"])
    ingest = {}
    for r in resp:
        ingest[r["run_id"]] = min(ingest.get(r["run_id"], r["fetched_at"]), r["fetched_at"])
    out = {}
    for k, it in first.items():
        d = details.get((it["run_id"], str(it["id"])))
        body = json.loads(d[1]) if d and d[1] else {}
        movie = it["content_type"] == "movie"
        out[k] = dict(it, budget=body.get("budget") if movie else None, revenue=body.get("revenue") if movie else None,
                      ingest_date=ingest[it["run_id"]].date())
    return out


@pytest.mark.parametrize("name", ROOTS)
def test_flatten_and_word_count(spark, name):
    root = folder(name)
    items = py_items(root)
    got = {(r.response_id, r.position): (r.id, r.title, r.release_date, r.content_type) for r in harvest.flatten_api_pages(spark, root).collect()}
    assert got == {(i["response_id"], i["position"]): (i["id"], i["title"], i["release_date"], i["content_type"]) for i in items}
    words = sum(len(re.findall(r"[\w-]+", i["overview"])) for i in items if i["overview"] is not None)
    r = harvest.overview_word_count(spark, root).collect()[0]
    assert (r.overviews, r.words) == (sum(i["overview"] is not None for i in items), words)
    codes = {(r.response_id, r.position): r.genre_codes for r in harvest.clean_genre_lists(spark, root).collect()}
    for i in items:
        g = i["genre_ids"]
        assert codes[(i["response_id"], i["position"])] == (None if g is None else sorted({c for c in g if c in GENRES}))


@pytest.mark.parametrize("name", ROOTS)
def test_harvest_catalog(spark, name):
    root = folder(name)
    exp = py_harvest(root)
    got = {(r.run_id, r.feed, r.id): r for r in harvest.harvest_catalog(spark, root).collect()}
    assert set(got) == set(exp)
    for k, e in exp.items():
        g = got[k]
        assert (g.title, g.release_date, g.budget, g.revenue, g.ingest_date, g.content_type) == (
            e["title"], e["release_date"], e["budget"], e["revenue"], e["ingest_date"], e["content_type"]
        ), k


def py_films(root):
    """Latest promoted row per film id, with its franchise id."""
    movies = [e for e in py_harvest(root).values() if e["content_type"] == "movie" and e["genre_ids"] is not None and 16 in e["genre_ids"]]
    best = {}
    for e in movies:
        key = (e["ingest_date"], e["run_id"], 0 if e["feed"] == "discover/movie" else -1)
        if e["id"] not in best or key > best[e["id"]][0]:
            best[e["id"]] = (key, e)
    out = {}
    for fid, (_, e) in best.items():
        norm = None if e["title"] is None else e["title"].strip(" ").lower()
        fr = next((i + 1 for i, kw in enumerate(RULES) if norm is not None and kw in norm), None)
        try:
            rel = dt.date.fromisoformat(e["release_date"]) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", e["release_date"] or "") else None
        except ValueError:
            rel = None
        out[fid] = dict(e, norm=norm, franchise=fr, release=rel, budget=e["budget"] or 0, revenue=e["revenue"] or 0)
    return out


@pytest.mark.parametrize("name", ROOTS)
def test_franchise_and_dashboard(spark, name):
    root = folder(name)
    films = py_films(root)
    got = {r.film_id: (r.title, r.franchise_id) for r in refine.franchise_dimension(spark, root).collect()}
    assert got == {k: (f["norm"], f["franchise"]) for k, f in films.items() if f["franchise"] is not None}
    by_fr = {}
    for f in films.values():
        if f["franchise"] is not None:
            by_fr.setdefault(f["franchise"], []).append(f)
    rev = {r.franchise_id: (r.films, r.mean_revenue) for r in dashboard.revenue_by_franchise(spark, root).collect()}
    same(rev, {k: (len(v), sum(f["revenue"] for f in v) / len(v)) for k, v in by_fr.items()})
    star = by_fr.get(1, [])
    assert dashboard.franchise_title_count(spark, root).collect()[0].titles == len(star)
    years = {}
    for f in star:
        if f["release"] is not None:
            years.setdefault(f["release"].year, []).append(f)
    pop = {r.year: (r.films, r.mean_popularity) for r in dashboard.popularity_by_year(spark, root).collect()}
    same(pop, {y: (len(v), sum(f["popularity"] for f in v) / len(v)) for y, v in years.items()})
    titles = {}
    for f in star:
        p = None if f["revenue"] == 0 or f["budget"] == 0 else f["revenue"] - f["budget"]
        titles.setdefault(f["norm"], []).append(p)
    prof = {r.title: (r.films, r.mean_profit) for r in dashboard.profit_by_title(spark, root).collect()}
    same(prof, {t: (len(v), (sum(x for x in v if x is not None) / len([x for x in v if x is not None])) if any(x is not None for x in v) else None) for t, v in titles.items()})


@pytest.mark.parametrize("name", ROOTS)
def test_number_films(spark, name):
    root = folder(name)
    movies = [e for e in py_harvest(root).values() if e["content_type"] == "movie" and e["genre_ids"] is not None and 16 in e["genre_ids"]]
    pairs = set()
    for e in movies:
        if e["title"] is None:
            continue
        rd = e["release_date"] or ""
        try:
            d = dt.date.fromisoformat(rd) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", rd) else None
        except ValueError:
            d = None
        pairs.add((e["title"].strip(" ").lower(), d))
    ordered = sorted(pairs, key=lambda p: (p[0].encode("utf-8"), p[1] is not None, p[1] or dt.date.min))
    got = {(r.title, r.release_date): r.film_no for r in refine.number_films(spark, root).collect()}
    assert got == {p: i + 1 for i, p in enumerate(ordered)}


def py_release_dates(root):
    best = {}
    for r in rows(root, "game_search"):
        s = r["first_release_date"]
        if s is None or r["term"].lower() not in r["game_name"].lower():
            continue
        d = dt.date(1970, 1, 1) + dt.timedelta(days=s // 86400)
        if not 1996 <= d.year <= 2022:
            continue
        key = (r["searched_at"], -r["position"])
        if r["term"] not in best or key > best[r["term"]][0]:
            best[r["term"]] = (key, d, r["game_name"])
    return {t: (d, n) for t, (_, d, n) in best.items()}


@pytest.mark.parametrize("name", ROOTS)
def test_games(spark, name):
    root = folder(name)
    exp = py_release_dates(root)
    got = {r.game: (r.release_date, r.game_name) for r in harvest.harvest_release_dates(spark, root).collect()}
    assert got == exp
    films = py_films(root)
    links = rows(root, "title_links")
    out = {}
    for i, g in enumerate(sorted(exp, key=lambda s: s.encode("utf-8"))):
        d = exp[g][0]
        cands = [ln for ln in links if ln["game_title"].strip(" ").lower() == g.strip(" ").lower() and ln["game_date"] == d.isoformat()]
        film = None
        if cands:
            e = max(cands, key=lambda ln: ln["link_no"])
            ids = [k for k, f in films.items() if f["original_title"] is not None and f["original_title"].strip(" ").lower() == e["film_title"].strip(" ").lower()
                   and f["release"] is not None and f["release"].isoformat() == e["film_date"]]
            film = min(ids) if ids else None
        out[g] = (i + 1, d, film)
    got = {r.game_title: (r.game_no, r.game_release_date, r.film_id) for r in refine.game_dimension(spark, root).collect()}
    assert got == out


def py_movies(root):
    return [e for e in py_harvest(root).values() if e["content_type"] == "movie" and e["genre_ids"] is not None and 16 in e["genre_ids"]]


def _iso(text):
    try:
        return dt.date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text or "") else None
    except ValueError:
        return None


@pytest.mark.parametrize("name", ROOTS)
def test_match_catalogues_equals_or_join(spark, name):
    root = folder(name)
    api = [(e["id"], e["title"], e["original_title"]) for e in py_movies(root)]
    csv_rows = [(r[0], r[1], r[2]) for r in {tuple(r) for r in catalog.promote_catalog_csv(spark, root).collect()} if r[0] is not None]

    def norm(t):
        return None if t is None else t.strip(" ").lower()

    pairs = {}
    for aid, at, ao in api:
        for cid, ct, co in csv_rows:
            on_t = norm(at) is not None and norm(at) == norm(ct)
            on_o = norm(ao) is not None and norm(ao) == norm(co)
            if on_t or on_o:
                old = pairs.get((aid, cid), (False, False))
                pairs[(aid, cid)] = (old[0] or on_t, old[1] or on_o)
    got = {(r.api_id, r.csv_id): (r.on_title, r.on_original_title) for r in refine.match_catalogues(spark, root).collect()}
    assert got == pairs


@pytest.mark.parametrize("name", ROOTS)
def test_link_games_nearest_date_brute_force(spark, name):
    root = folder(name)
    films = py_films(root)
    games = py_release_dates(root)
    expected = {}
    for g, (d, _) in games.items():
        norm = g.strip(" ").lower()
        fr = next((i + 1 for i, kw in enumerate(RULES) if kw in norm), None)
        if fr is None:
            continue
        best = None
        for fid, f in films.items():
            if f["franchise"] != fr or f["release"] is None:
                continue
            gap = abs((f["release"] - d).days)
            cand = (gap, f["release"], fid)
            if gap <= 365 and (best is None or cand < best):
                best = cand
        expected[g] = (d, fr, best[2] if best else None, best[0] if best else None)
    got = {r.game: (r.release_date, r.franchise_id, r.film_id, r.days_apart) for r in refine.link_games_nearest_date(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("name", ROOTS)
def test_game_side_dashboard_measures(spark, name):
    root = folder(name)
    films = py_films(root)
    star = {k: f for k, f in films.items() if f["franchise"] == 1}
    dim = {r.game_title: (r.game_release_date, r.film_id) for r in refine.game_dimension(spark, root).collect()}
    linked = {g: v for g, v in dim.items() if v[1] is not None and v[1] in star}
    got = {r.game_title: (r.films, r.mean_popularity) for r in dashboard.popularity_by_related_game(spark, root).collect()}
    same(got, {g: (1, star[v[1]]["popularity"]) for g, v in linked.items()})
    film_side = {}
    for f in star.values():
        if f["release"] is not None:
            film_side.setdefault(f["release"].year, []).append(f["revenue"])
    game_side = {}
    for g, (d, _) in linked.items():
        game_side.setdefault(d.year, set()).add(g)
    years = set(film_side) | set(game_side)
    exp = {y: ((sum(film_side[y]) / len(film_side[y])) if y in film_side else None, len(game_side.get(y, ()))) for y in years}
    got2 = {r.year: (r.mean_revenue, r.games) for r in dashboard.revenue_vs_releases(spark, root).collect()}
    same(got2, exp)


@pytest.mark.parametrize("name", ROOTS)
def test_time_dimension_and_genres(spark, name):
    root = folder(name)
    movies = py_movies(root)
    dates = {_iso(e["release_date"]) for e in movies} - {None}
    got = {r.date: (r.year, r.month, r.day, r.weekday) for r in refine.time_dimension(spark, root).collect()}
    assert got == {d: (d.year, d.month, d.day, (d.weekday() + 1) % 7) for d in dates}
    names = {28: "Action", 12: "Adventure", 16: "Animation", 35: "Comedy", 80: "Crime", 99: "Documentary", 18: "Drama",
             10751: "Family", 14: "Fantasy", 36: "History", 27: "Horror", 10402: "Music", 9648: "Mystery", 10749: "Romance",
             878: "Science Fiction", 10770: "TV Movie", 53: "Thriller", 10752: "War", 37: "Western"}
    got_g = {(r.run_id, r.feed, r.id): r.genres for r in harvest.decode_genres(spark, root).collect()}
    assert got_g == {(e["run_id"], e["feed"], e["id"]): ", ".join(names.get(c, "Desconhecido") for c in e["genre_ids"]) for e in movies}


@pytest.mark.parametrize("name", ROOTS)
def test_series_by_franchise(spark, name):
    root = folder(name)
    series = [e for e in py_harvest(root).values() if e["content_type"] == "tv" and e["genre_ids"] is not None and 16 in e["genre_ids"]]
    best = {}
    for e in series:
        key = (e["ingest_date"], e["run_id"])
        if e["id"] not in best or key > best[e["id"]][0]:
            best[e["id"]] = (key, e)
    expected = {}
    for sid, (_, e) in best.items():
        norm = None if e["title"] is None else e["title"].strip(" ").lower()
        fr = next((i + 1 for i, kw in enumerate(RULES) if norm is not None and kw in norm), None)
        if fr is not None:
            expected[sid] = (norm, fr)
    got = {r.series_id: (r.title, r.franchise_id) for r in refine.series_by_franchise(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("name", ROOTS)
def test_route_archive_members(spark, name):
    root = folder(name)
    files = {}
    for r in rows(root, "catalog_csv_lines"):
        files.setdefault(r["file_path"], []).append(r)
    expected = {}
    for path, lines in files.items():
        fname = path.rsplit("/", 1)[-1]
        low = fname.lower()
        if not low.endswith(".csv"):
            continue
        route = "movies" if "movies" in low else "series" if "series" in low else None
        if route is None:
            continue
        y, m, d = re.search(r"/(\d{4})/(\d{2})/(\d{2})/[^/]*$", path).groups()
        data = sum(1 for ln in lines if ln["line_no"] > 1 and ln["line"].strip(" ") != "")
        expected[path] = (route, dt.date(int(y), int(m), int(d)), len(lines), data)
    got = {r.file_path: (r.route, r.ingest_date, r.line_count, r.data_lines) for r in catalog.route_archive_members(spark, root).collect()}
    assert got == expected


def _compact(text):
    if text is None or not re.fullmatch(r"\d{8}", text):
        return None
    try:
        return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return None
