"""Franchise history, event comparison and game correlation against plain Python."""

import datetime as dt
import itertools
import random
import statistics

import pytest

from lakeshape.plans import history

TITLES = "franchise_id int, content_type string, release_year int, rating double, popularity double, revenue double"


def sample_titles():
    draw = random.Random(5)
    maybe = lambda value: None if draw.random() < 0.2 else value
    rows = [
        (draw.randint(1, 3), draw.choice(["movie", "tv"]), draw.randint(2011, 2024), maybe(float(draw.randint(0, 9))), maybe(float(draw.randint(0, 4))), float(draw.randint(0, 5)))
        for _ in range(150)
    ]
    return [*rows, (9, "tv", 2015, None, None, None)]


def mean(values):
    known = [v for v in values if v is not None]
    return statistics.fmean(known) if known else None


def test_yearly_history_and_its_peak(spark):
    rows = sample_titles()
    got = {r[:3]: r[3:] for r in map(tuple, history.yearly_history(spark.createDataFrame(rows, TITLES)).collect())}
    assert set(got) == {r[:3] for r in rows}
    for key, (titles, rating, popularity, revenue, is_peak) in got.items():
        own = [r for r in rows if r[:3] == key]
        assert titles == len(own)
        assert (rating, popularity, revenue) == pytest.approx(tuple(mean([r[i] for r in own]) for i in (3, 4, 5)))
        rivals = [(-v[2], k[2]) for k, v in got.items() if k[:2] == key[:2] and v[2] is not None]
        assert is_peak == (popularity is not None and min(rivals) == (-popularity, key[2]))


def test_events_compare_three_years_on_each_side(spark):
    rows = sample_titles()
    got = {r[:3]: r[3:] for r in map(tuple, history.compare_periods(spark.createDataFrame(rows, TITLES)).collect())}
    expected = {}
    for event, key in itertools.product((2016, 2020), {r[:2] for r in rows}):
        own = [r for r in rows if r[:2] == key]
        before = [r[4] for r in own if event - 3 <= r[2] <= event - 1]
        after = [r[4] for r in own if event <= r[2] <= event + 2]
        if before or after:
            expected[event, *key] = (len(before), len(after), mean(before), mean(after))
    assert set(got) == set(expected)
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


def test_correlation_of_films_with_games_nearby(spark):
    draw = random.Random(8)
    day = lambda: dt.date(2015, 1, 1) + dt.timedelta(draw.randint(0, 2500))
    films = [(draw.randint(1, 3), day(), draw.choice([None, 1.5, 2.0, 7.25]), draw.randint(0, 9)) for _ in range(60)]
    # one film alone, and a franchise whose films all earn the same
    films += [(7, day(), 1.0, 5), (8, dt.date(2016, 1, 1), 1.0, 4), (8, dt.date(2019, 1, 1), 3.0, 4)]
    games = [(draw.randint(1, 4), day()) for _ in range(40)] + [(8, dt.date(2016, 12, 31)), (8, dt.date(2015, 1, 1))]
    got = history.release_correlation(
        spark.createDataFrame(films, "franchise_id int, release date, popularity double, revenue bigint"),
        spark.createDataFrame(games, "franchise_id int, release date"),
    )
    got = {r[0]: tuple(r)[1:] for r in got.collect()}

    def pearson(pairs):
        pairs = [p for p in pairs if None not in p]
        if len({a for a, _ in pairs}) < 2 or len({b for _, b in pairs}) < 2:
            return None
        return statistics.correlation(*zip(*pairs))

    counted = [(f, sum(g[0] == f[0] and abs((g[1] - f[1]).days) <= 365 for g in games)) for f in films]
    for franchise in {None} | {f[0] for f in films}:
        own = [(f, n) for f, n in counted if franchise in (None, f[0])]
        expected = (len(own), sum(n for _, n in own), pearson([(n, f[2]) for f, n in own]), pearson([(n, f[3]) for f, n in own]))
        assert got.pop(franchise) == pytest.approx(expected, abs=1e-6)
    assert not got


def test_without_films_there_is_no_row(spark):
    films = spark.createDataFrame([], "franchise_id int, release date, popularity double, revenue bigint")
    assert history.release_correlation(films, films.select("franchise_id", "release")).count() == 0
