"""Refined zone: conform and link the trusted catalogues into a film star.

Films are the trusted animated API films, one per id (its latest harvest).
Franchises come from ordered keyword rules on the normalised title; games
are linked to films through a curated game-film list, or by the nearest
release date within a franchise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.arrays import decode_array
from lakeshape.functions.dates import date_parts, parse_iso_date, year_to_date
from lakeshape.functions.text import match_key
from lakeshape.operators.components import connected_components
from lakeshape.operators.dedup import first_per_key
from lakeshape.operators.joins import match_any_key, nearest_by_date
from lakeshape.operators.keys import extend_keys
from lakeshape.operators.ranking import dense_number
from lakeshape.plans import catalog, harvest
from lakeshape.session import materialize, scratch_path
from lakeshape.sources.tables import read_table
from lakeshape.sources.writers import write_parquet, write_partitioned

# Franchise rules in priority order: franchise id and title keyword.
FRANCHISE_RULES = [
    (1, "starbloom"),
    (2, "mechadon"),
    (3, "pixel paws"),
    (4, "kaiju kids"),
    (5, "moonrangers"),
    (6, "tidewalkers"),
    (7, "glimmerfox"),
    (8, "ironpetal"),
    (9, "cloudhopper"),
    (10, "runeblade"),
    (11, "quillmon"),
    (12, "zephyr squad"),
]
NEAREST_DAYS = 365


def franchise_label(keyword: str) -> str:
    return " ".join(w[:1].upper() + w[1:] for w in keyword.split(" "))


def franchise_id_of(norm_title: Column, rules=FRANCHISE_RULES) -> Column:
    """Id of the first rule whose keyword occurs in the title (rule order
    wins over position in the title); NULL when none does."""
    out = None
    for fid, kw in rules:
        cond = norm_title.contains(kw)
        out = F.when(cond, F.lit(fid)) if out is None else out.when(cond, F.lit(fid))
    return out.cast("int")


def franchise_name_of(fid: Column, rules=FRANCHISE_RULES) -> Column:
    out = None
    for i, kw in rules:
        cond = fid == i
        out = F.when(cond, F.lit(franchise_label(kw))) if out is None else out.when(cond, F.lit(franchise_label(kw)))
    return out


def ingest_date_of(df: DataFrame) -> Column:
    return F.make_date(F.col("ingest_year"), F.col("ingest_month"), F.col("ingest_day"))


def latest_films(movies: DataFrame) -> DataFrame:
    """One row per film id: greatest ingest date, then run, then the
    discover feed before the search feed."""
    feed_rank = F.when(F.col("feed") == "discover/movie", 0).otherwise(1)
    return first_per_key(
        movies.withColumn("__ingest", ingest_date_of(movies)),
        ["id"],
        [F.col("__ingest").desc(), F.col("run_id").desc(), feed_rank.asc()],
    ).drop("__ingest")


def films(spark: SparkSession, root: str) -> DataFrame:
    """Latest trusted row of each film, with normalised title, parsed release
    date and year, franchise id and name."""
    return tagged_films(latest_films(harvest.promote_api_movies(spark, root)))


def tagged_films(latest: DataFrame) -> DataFrame:
    norm = match_key(F.col("title"))
    rel = parse_iso_date(F.col("release_date"))
    fid = franchise_id_of(norm)
    return latest.select(
        "*",
        norm.alias("norm_title"),
        rel.alias("release"),
        F.year(rel).alias("year"),
        fid.alias("franchise_id"),
        franchise_name_of(fid).alias("franchise"),
    )


# ---------------------------------------------------------------- dimensions


def franchise_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Films tagged with their franchise (untagged films give no row)."""
    return franchise_rows(films(spark, root))


def franchise_rows(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("franchise_id").isNotNull()).select(
        F.col("id").alias("film_id"), F.col("norm_title").alias("title"), "franchise_id", "franchise"
    )


def latest_series(series: DataFrame) -> DataFrame:
    """One row per series id: greatest ingest date, then run."""
    return first_per_key(series, ["id"], [ingest_date_of(series).desc(), F.col("run_id").desc()])


def tagged_series(spark: SparkSession, root: str) -> DataFrame:
    """Latest trusted row of each series with normalised title, year of its
    first broadcast, franchise id and name; untagged series give no row."""
    norm = match_key(F.col("title"))
    fid = franchise_id_of(norm)
    tagged = latest_series(harvest.promote_api_series(spark, root)).select(
        "*",
        norm.alias("norm_title"),
        F.year(parse_iso_date(F.col("first_air_date"))).alias("year"),
        fid.alias("franchise_id"),
        franchise_name_of(fid).alias("franchise"),
    )
    return tagged.where(F.col("franchise_id").isNotNull())


def series_by_franchise(spark: SparkSession, root: str) -> DataFrame:
    """Trusted animated series tagged with the franchise rules."""
    return tagged_series(spark, root).select(
        F.col("id").alias("series_id"), F.col("norm_title").alias("title"), "franchise_id", "franchise"
    )


def date_dimension(dates: DataFrame) -> DataFrame:
    """Distinct dates of a one-column frame with their calendar parts."""
    day = F.col(dates.columns[0])
    return dates.where(day.isNotNull()).distinct().select(day.alias("date"), *date_parts(day))


def time_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Distinct valid release dates of trusted films with calendar parts."""
    return date_dimension(harvest.promote_api_movies(spark, root).select(parse_iso_date(F.col("release_date")).alias("date")))


def number_films(spark: SparkSession, root: str) -> DataFrame:
    """Dense film numbers 1..N over distinct (normalised title, release date),
    in title then date order (NULL date first)."""
    m = harvest.promote_api_movies(spark, root)
    pairs = m.select(match_key(F.col("title")).alias("title"), parse_iso_date(F.col("release_date")).alias("release_date"))
    pairs = pairs.where(F.col("title").isNotNull()).distinct()
    return dense_number(pairs, [F.col("title").asc(), F.col("release_date").asc_nulls_first()], "film_no")


def stable_film_keys(spark: SparkSession, root: str) -> DataFrame:
    """Film keys that survive reloads, built up in a stored key table."""
    return extend_film_keys(harvest.promote_api_movies(spark, root), scratch_path(spark, "film-keys"))


def extend_film_keys(films: DataFrame, path: str) -> DataFrame:
    """Number the films that the key table at ``path`` doesn't know yet; return all keys.

    ``films`` holds the trusted films of one or more harvests.  Known films keep
    their number, and a harvest that is loaded again changes nothing.
    """
    films = films.withColumn("ingest_date", ingest_date_of(films)).select(
        match_key(F.col("title")).alias("title"),
        parse_iso_date(F.col("release_date")).alias("release_date"),
        "ingest_date",
        F.col("run_id").alias("first_run_id"),
    )
    order = [F.col("title").asc(), F.col("release_date").asc_nulls_first()]
    named = films.where(F.col("title").isNotNull())
    keys = extend_keys(named, path, ["title", "release_date"], ["ingest_date", "first_run_id"], order, "film_key")
    return keys.select("title", "release_date", "film_key", "first_run_id")


def match_catalogue_frames(api: DataFrame, csv: DataFrame) -> DataFrame:
    return match_any_key(
        api.select(F.col("id").alias("api_id"), "title", "original_title"),
        csv.where(F.col("id").isNotNull()).select(F.col("id").alias("csv_id"), "title", "original_title"),
        "api_id",
        "csv_id",
        [("title", "title", "on_title"), ("original_title", "original_title", "on_original_title")],
        normalize=match_key,
    )


def match_catalogues(spark: SparkSession, root: str) -> DataFrame:
    """API film ids linked to catalogue ids by equal normalised title or
    equal normalised original title."""
    return match_catalogue_frames(harvest.promote_api_movies(spark, root), catalog.promote_catalog_csv(spark, root))


def games(spark: SparkSession, root: str) -> DataFrame:
    return harvest.harvest_release_dates(spark, root)


def game_dimension_frames(game_rows: DataFrame, links: DataFrame, film_rows: DataFrame) -> DataFrame:
    numbered = dense_number(game_rows.select("game", "release_date"), [F.col("game").asc()], "game_no")
    entries = links.select(
        "link_no", match_key(F.col("game_title")).alias("__g"), F.col("game_date").alias("__gd"),
        match_key(F.col("film_title")).alias("__ft"), parse_iso_date(F.col("film_date")).alias("__fd"),
    )
    keyed = numbered.select(
        "game_no", "game", "release_date", match_key(F.col("game")).alias("__g"),
        F.date_format(F.col("release_date"), "yyyy-MM-dd").alias("__gd"),
    )
    with_entry = first_per_key(
        keyed.join(entries, on=["__g", "__gd"], how="inner"), ["game"], [F.col("link_no").desc()]
    ).select("game", "__ft", "__fd")
    candidates = film_rows.select(
        F.col("id").alias("film_id"), match_key(F.col("original_title")).alias("__ft"),
        parse_iso_date(F.col("release_date")).alias("__fd"),
    ).where(F.col("__ft").isNotNull() & F.col("__fd").isNotNull())
    linked = with_entry.join(candidates, on=["__ft", "__fd"], how="inner").groupBy("game").agg(
        F.min("film_id").alias("film_id")
    )
    return numbered.join(linked, on="game", how="left").select(
        "game_no", F.col("game").alias("game_title"), F.col("release_date").alias("game_release_date"), "film_id"
    )


def game_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Numbered games with a film id from the curated game-film list."""
    f = latest_films(harvest.promote_api_movies(spark, root))
    return game_dimension_frames(games(spark, root), read_table(spark, root, "title_links"), f)


def link_games_nearest_date(spark: SparkSession, root: str, max_days: int = NEAREST_DAYS) -> DataFrame:
    """Computed game-film crosswalk: per game with a franchise, the film of
    that franchise released nearest in time, within ``max_days``."""
    g = games(spark, root).select("game", "release_date")
    g = g.withColumn("franchise_id", franchise_id_of(match_key(F.col("game")))).where(F.col("franchise_id").isNotNull())
    f = films(spark, root).where(F.col("release").isNotNull() & F.col("franchise_id").isNotNull()).select(
        "franchise_id", F.col("id").alias("film_id"), "release"
    )
    near = nearest_by_date(g, f, ["franchise_id"], "game", "release_date", "film_id", "release", max_days)
    return g.join(near, on="game", how="left").select("game", "release_date", "franchise_id", "film_id", "days_apart")


# ---------------------------------------------------------------- film fact


def guarded_difference(a: Column, b: Column) -> Column:
    """a - b, or NULL when either is 0 (0 means unknown money)."""
    return F.nullif(a, F.lit(0)) - F.nullif(b, F.lit(0))


def catalogue_versions(rows: DataFrame) -> DataFrame:
    """One row per catalogue id: of several versions the first in column
    order, so a rerun keeps the same one.  Rows without an id all stay."""
    own = F.when(F.col("id").isNull(), F.xxhash64(*rows.columns))
    order = [F.col(c).asc_nulls_last() for c in rows.columns]
    return first_per_key(rows.withColumn("__own", own), ["id", "__own"], order).drop("__own")


def listings_by_title(csv_films: DataFrame, column: str) -> DataFrame:
    """``key, listing``: for each normalised title the catalogue version with the smallest id.

    Of several versions of that id only those with this title count, and the
    smallest is kept, so a rerun keeps the same one."""
    version = F.struct(F.col("id").alias("catalogue_id"), "release_year", "runtime_minutes", "vote_average")
    keyed = csv_films.where(F.col("id").isNotNull()).select(match_key(F.col(column)).alias("key"), version.alias("listing"))
    return keyed.where(F.col("key").isNotNull()).groupBy("key").agg(F.min("listing").alias("listing"))


def film_fact_frames(api_films: DataFrame, csv_films: DataFrame) -> DataFrame:
    """What reports measure about each film, one row per normalised title and release date.

    A film of the API takes what the API doesn't know (runtime, a missing year or
    rating) from the catalogue listing of the same title or original title with
    the smallest id.  The most popular of equal films stays."""
    by_title = listings_by_title(csv_films, "title").toDF("title_key", "titled")
    by_original = listings_by_title(csv_films, "original_title").toDF("original_key", "original")
    found = (
        api_films.withColumns({"title_key": match_key(F.col("title")), "original_key": match_key(F.col("original_title"))})
        .where(F.col("title_key").isNotNull())
        .join(by_title, "title_key", "left")
        .join(by_original, "original_key", "left")
        .withColumn("listing", F.least("titled", "original"))
    )
    measures = found.select(
        F.col("id").alias("film_id"),
        "title_key",
        "title",
        F.coalesce(parse_iso_date(F.col("release_date")), year_to_date(F.col("listing.release_year"))).alias("release_date"),
        franchise_id_of(F.col("title_key")).alias("franchise_id"),
        "popularity",
        F.coalesce("vote_average", F.col("listing.vote_average").cast("double")).alias("vote_average"),
        "budget",
        "revenue",
        guarded_difference(F.col("revenue"), F.col("budget")).alias("profit"),
        "listing.runtime_minutes",
        "listing.catalogue_id",
    )
    one = first_per_key(measures, ["title_key", "release_date"], [F.col("popularity").desc_nulls_last(), F.col("film_id")])
    return dense_number(one, [F.col("title_key").asc(), F.col("release_date").asc_nulls_first()], "film_no").drop("title_key")


def refine_film_fact(spark: SparkSession, root: str) -> DataFrame:
    """The refined film fact built from both trusted catalogues."""
    api = latest_films(harvest.promote_api_movies(spark, root))
    return film_fact_frames(api, catalog.promote_catalog_csv(spark, root))


def write_refined(spark: SparkSession, root: str, refined_root: str) -> None:
    """Write the film fact by release date, and the franchise, time and game
    dimensions beside it."""
    base = refined_root.rstrip("/")
    write_partitioned(refine_film_fact(spark, root), f"{base}/film_fact", ["release_date"])
    write_parquet(franchise_dimension(spark, root), f"{base}/franchises")
    write_parquet(time_dimension(spark, root), f"{base}/dates")
    write_parquet(game_dimension(spark, root), f"{base}/games")


# ---------------------------------------------------------------- union variant


def catalogue_series(spark: SparkSession, root: str) -> DataFrame:
    """Series rows of the catalogue files (same positional layout as films)."""
    lines = catalog.csv_lines(catalog.catalog_lines(spark, root), catalog.SERIES_PREFIX)
    return catalog.promote_catalog_rows(catalog.parse_catalog_rows(lines))


def aligned_union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def financial_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Budget, revenue and profit of every film of either catalogue, one row
    per source and film.  The catalogue files have no money."""
    api = latest_films(harvest.promote_api_movies(spark, root)).select(
        F.lit("api").alias("source"), F.col("id").cast("string").alias("film_id"), "budget", "revenue"
    )
    local = catalog.promote_catalog_csv(spark, root).where(F.col("id").isNotNull()).select(
        F.lit("csv").alias("source"), F.col("id").alias("film_id")
    )
    films = api.unionByName(local.distinct(), allowMissingColumns=True)
    return films.withColumn("profit", guarded_difference(F.col("revenue"), F.col("budget")))


# Genre spellings of the catalogue files that mean a genre of the film API.
GENRE_SPELLINGS = {"animação": "animation"}


def genre_list(names: Column) -> Column:
    """Distinct lower-cased genres of a comma-separated text, in one spelling each."""
    known = F.create_map(*[F.lit(x) for pair in GENRE_SPELLINGS.items() for x in pair])
    genres = F.transform(F.split(F.lower(names), ","), lambda g: F.coalesce(F.try_element_at(known, F.trim(g)), F.trim(g)))
    return F.array_distinct(F.array_remove(genres, ""))


def stacked_titles(api: DataFrame, local: DataFrame, date_column: str) -> DataFrame:
    """API and catalogue titles as one fact with their money, one row per source and id.

    Only the film API knows money; profit is null where budget or revenue is unknown."""
    money = [(F.col(c) if c in api.columns else F.lit(None)).cast("bigint").alias(c) for c in ("budget", "revenue")]
    stacked = aligned_union([
        api.select(
            F.lit("api").alias("source"), F.col("id").cast("string").alias("source_id"), "title", "original_title",
            parse_iso_date(F.col(date_column)).alias("release_date"), "popularity", "vote_average", "vote_count",
            genre_list(decode_array(F.col("genre_ids"))).alias("genres"), *money,
        ),
        catalogue_versions(local).select(
            F.lit("csv").alias("source"), F.col("id").alias("source_id"), "title", "original_title",
            year_to_date(F.col("release_year")).alias("release_date"),
            F.col("vote_average").cast("double").alias("vote_average"), F.col("vote_count").cast("bigint").alias("vote_count"),
            genre_list(F.col("genre")).alias("genres"),
        ),
    ])
    profit = guarded_difference(F.col("revenue"), F.col("budget"))
    return stacked.withColumns({"profit": profit, "norm_title": match_key(F.col("title")), "release_year": F.year("release_date")})


def union_facts(spark: SparkSession, root: str, records: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Film and series facts stacked from every catalogue; ``records`` are the
    harvested ones if they are stored already."""
    records = harvest.harvest_catalog(spark, root) if records is None else records
    films, series = latest_films(harvest.promote_movies(records)), latest_series(harvest.promote_series(records))
    return (
        stacked_titles(films, catalog.promote_catalog_csv(spark, root), "release_date"),
        stacked_titles(series, catalogue_series(spark, root), "first_air_date"),
    )


def titles_per_genre(facts: DataFrame) -> DataFrame:
    """Number of titles that carry each genre."""
    return facts.select(F.explode("genres").alias("genre")).groupBy("genre").agg(F.count("*").alias("titles"))


def titles_by_game(game_rows: DataFrame, film_fact: DataFrame, series_fact: DataFrame) -> DataFrame:
    """Each game with the films and series of its normalised title, one row
    per game and title; a game without any keeps one row with NULLs."""
    key = lambda fact, kind: fact.select("norm_title", F.lit(kind).alias("content_type"), "source", "source_id")
    titles = key(film_fact, "movie").unionByName(key(series_fact, "tv"))
    named = game_rows.select("game", match_key(F.col("game")).alias("norm_title"))
    return named.join(titles, "norm_title", "left").select("game", "content_type", "source", "source_id")


def refine_by_union_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Film and series facts of all catalogues, their dimensions, and the
    bridge from games to films and series.  The harvest and both facts are
    stored first, since most tables are built from them."""
    film_fact, series_fact = map(materialize, union_facts(spark, root, materialize(harvest.harvest_catalog(spark, root))))
    both = film_fact.unionByName(series_fact)
    game_rows = games(spark, root)
    franchise = franchise_id_of(F.col("norm_title"))
    return {
        "film_fact": film_fact,
        "series_fact": series_fact,
        "dim_time": date_dimension(both.select("release_date")),
        "dim_genre": titles_per_genre(both),
        "dim_franchise": film_fact.select("source", "source_id", franchise.alias("franchise_id")).where("franchise_id is not null"),
        "dim_game": game_rows.select("game", F.col("release_date").alias("game_release_date")),
        "dim_financial": film_fact.where("source_id is not null").select(
            "source", F.col("source_id").alias("film_id"), "budget", "revenue", "profit"
        ),
        "bridge": titles_by_game(game_rows, film_fact, series_fact),
    }


def refine_by_union(spark: SparkSession, root: str) -> DataFrame:
    """Film fact of the union variant (films from every catalogue)."""
    return union_facts(spark, root)[0]


def game_film_series_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Bridge of the union variant from games to films and series."""
    return titles_by_game(games(spark, root), *union_facts(spark, root))


def catalogue_genre_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Genre dimension of the union variant, with the number of titles."""
    film_fact, series_fact = union_facts(spark, root)
    return titles_per_genre(film_fact.unionByName(series_fact))


def write_refine_by_union(spark: SparkSession, root: str, refined_root: str) -> None:
    """Write all tables of the union variant, the facts by release year."""
    for name, df in refine_by_union_tables(spark, root).items():
        path = f"{refined_root.rstrip('/')}/union/{name}"
        if name.endswith("_fact"):
            write_partitioned(df, path, ["release_year"])
        else:
            write_parquet(df, path)


# ---------------------------------------------------------------- serving


def serving_view_frames(fact: DataFrame, franchise: DataFrame, time: DataFrame, game: DataFrame) -> DataFrame:
    """Flat reporting view: one row per film and linked game (a film with no
    game keeps one row).  Film measures must be averaged per film, not per
    row, since several games can link to one film."""
    linked = game.where(F.col("film_id").isNotNull()).select(
        "film_id", F.col("game_title").alias("related_game"), "game_release_date"
    )
    return (
        fact.join(franchise.select("film_id", "franchise"), "film_id", "left")
        .join(time.select(F.col("date").alias("release_date"), "year", "month", "day", "weekday"), "release_date", "left")
        .join(linked, "film_id", "left")
    )


def serving_view(spark: SparkSession, root: str) -> DataFrame:
    """One flat reporting view over the film fact and its dimensions.  The
    films are stored first, since all but the game list are built from them."""
    latest = materialize(latest_films(harvest.promote_api_movies(spark, root)))
    fact = materialize(film_fact_frames(latest, catalog.promote_catalog_csv(spark, root)))
    game = game_dimension_frames(games(spark, root), read_table(spark, root, "title_links"), latest)
    return serving_view_frames(fact, franchise_rows(tagged_films(latest)), date_dimension(fact.select("release_date")), game)


def same_films(records: DataFrame) -> DataFrame:
    """Listings that are the same film: ``source, film_id, film_key, listings``.

    ``records`` has ``source, film_id, year, title, original_title``; rows equal in
    the first two describe one listing.  Listings with a title or an original title in
    common, apart from case and outer spaces, and released in the same year are
    the same film, also by way of others.  ``film_key`` is the smallest
    ``source:film_id`` of the film and ``listings`` their number.
    """
    listing = F.concat_ws(":", "source", "film_id")
    named = lambda kind: F.struct(F.lit(kind).alias("kind"), F.nullif(F.trim(F.lower(F.col(kind))), F.lit("")).alias("name"))
    names = records.select(listing.alias("a"), "year", F.inline(F.array(named("title"), named("original_title")))).dropna().distinct()
    # every listing is linked to the first one of its name, which joins as many as all pairs would
    first = names.groupBy("year", "kind", "name").agg(F.min("a").alias("b"), F.count("*").alias("bearers")).where("bearers > 1")
    roots = connected_components(names.join(first, ["year", "kind", "name"]).select("a", "b"))
    listings = records.select("source", "film_id", listing.alias("node")).distinct().join(roots, "node", "left")
    films = materialize(listings.select("source", "film_id", F.coalesce("root", "node").alias("film_key")))
    return films.join(films.groupBy("film_key").agg(F.count("*").alias("listings")), "film_key").select("source", "film_id", "film_key", "listings")


def unify_films(spark: SparkSession, root: str) -> DataFrame:
    """Which listings of the film API and of the catalogue files are the same animated film."""
    stored = harvest.responses(spark, root).unionByName(read_table(spark, root, "search_responses"))
    listed = harvest.listed_films(stored).where(F.array_contains("genre_ids", harvest.ANIMATION))
    year = F.year(parse_iso_date(F.col("release_date")))
    listed = listed.select(F.lit("api").alias("source"), F.col("id").cast("string").alias("film_id"), year.alias("year"), "title", "original_title")
    filed = catalog.promote_catalog_csv(spark, root)
    filed = filed.select(F.lit("csv").alias("source"), F.col("id").alias("film_id"), F.col("release_year").alias("year"), "title", "original_title")
    return same_films(materialize(listed.unionByName(filed).where(F.col("film_id").isNotNull()).distinct()))
