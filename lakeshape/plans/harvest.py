"""Raw and Trusted zones of the film-API harvest.

``api_responses`` keeps every HTTP response of each harvest run: paged feeds
(``discover/movie``, ``discover/tv``, ``search/movie``) and per-film detail
responses (feed ``movie``) carrying budget and revenue.  The jobs below turn
them into harvested records, land them, and promote the animated films and
series to trusted tables.
"""

from __future__ import annotations

import datetime as _dt
import time

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshape.functions.arrays import GENRE_NAMES, decode_array, known_codes_sorted
from lakeshape.functions.dates import epoch_to_date
from lakeshape.functions.text import word_tokens, word_total
from lakeshape.operators.dedup import first_per_key, latest_per_key
from lakeshape.operators.joins import contained_names
from lakeshape.operators.ranking import dense_number, top_k
from lakeshape.session import materialize
from lakeshape.sources.api import add_responses, fetch_by_key, fetch_each, fetch_pages, land_responses
from lakeshape.sources.tables import read_table
from lakeshape.sources.writers import clustered, write_json_arrays, write_partitioned

PAGED_FEEDS = ["discover/movie", "discover/tv", "search/movie"]
DETAIL_FEED = "movie"
SERIES_FEED = "discover/tv"
SEARCH_FEED = "search/movie"
ANIMATION = 16

ITEM_SCHEMA = (
    "id BIGINT, title STRING, original_title STRING, release_date STRING, "
    "name STRING, original_name STRING, first_air_date STRING, "
    "popularity DOUBLE, vote_average DOUBLE, vote_count BIGINT, genre_ids ARRAY<BIGINT>, overview STRING"
)
PAGE_SCHEMA = f"page INT, results ARRAY<STRUCT<{ITEM_SCHEMA}>>, total_pages INT"
DETAIL_SCHEMA = "id BIGINT, budget BIGINT, revenue BIGINT"

RECORD_COLS = [
    "id", "title", "original_title", "release_date", "popularity", "vote_average", "vote_count",
    "genre_ids", "overview", "content_type",
]


def responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def good_response() -> Column:
    return (F.col("http_status") == 200) & F.col("body").isNotNull()


def parsed_pages(resp: DataFrame) -> DataFrame:
    """Paged-feed responses with their body parsed (NULL doc when failed)."""
    pages = resp.where(F.col("feed").isin(*PAGED_FEEDS))
    return pages.withColumn("doc", F.when(good_response(), F.from_json(F.col("body"), PAGE_SCHEMA)))


def page_items(pages: DataFrame) -> DataFrame:
    """One row per element of each page's results array, with its 0-based
    position and the title/date fields chosen by feed."""
    exploded = pages.select(
        "response_id", "run_id", "feed", "request", "page", "fetched_at",
        # the outer form adds no filter on the parsed body, which would parse it again
        F.posexplode_outer(F.col("doc.results")).alias("position", "it"),
    ).where(F.col("position").isNotNull())
    tv = F.col("feed") == SERIES_FEED
    return exploded.select(
        "response_id", "run_id", "feed", "request", "page", "fetched_at",
        F.col("position").cast("int").alias("position"),
        F.col("it.id").alias("id"),
        F.when(tv, F.col("it.name")).otherwise(F.col("it.title")).alias("title"),
        F.when(tv, F.col("it.original_name")).otherwise(F.col("it.original_title")).alias("original_title"),
        F.when(tv, F.col("it.first_air_date")).otherwise(F.col("it.release_date")).alias("release_date"),
        F.col("it.popularity").alias("popularity"),
        F.col("it.vote_average").alias("vote_average"),
        F.col("it.vote_count").alias("vote_count"),
        F.col("it.genre_ids").alias("genre_ids"),
        F.col("it.overview").alias("overview"),
        F.when(tv, F.lit("tv")).otherwise(F.lit("movie")).alias("content_type"),
    )


def listed_films(resp: DataFrame) -> DataFrame:
    """One row per film that a successful page lists."""
    items = page_items(parsed_pages(resp).where(good_response()))
    return items.where(F.col("content_type") == "movie")


def films_from_games(spark: SparkSession, root: str) -> DataFrame:
    """Films made after games: every listed film whose title contains a game's name, in any case."""
    stored = responses(spark, root).unionByName(read_table(spark, root, "search_responses"))
    films = materialize(listed_films(stored).where(F.col("title").isNotNull()).select(F.col("id").alias("film_id"), "title").distinct())
    games = materialize(harvest_release_dates(spark, root).select("game", F.col("release_date").alias("game_release_date")))
    lowered, called = F.lower("title"), F.trim(F.lower("game"))
    pairs = contained_names(films.select(lowered), games.select(called))
    return (
        pairs.join(films.withColumn("text", lowered), "text")
        .join(games.withColumn("name", called), "name")
        .select("film_id", "title", "game", "game_release_date")
    )


def flatten_api_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed film or series of every successful page."""
    items = page_items(parsed_pages(responses(spark, root)).where(good_response()))
    return items.select(
        "response_id", "run_id", "feed", "page", "fetched_at", "position", "id", "title", "original_title",
        "release_date", "popularity", "vote_average", "vote_count", "genre_ids", "overview", "content_type",
    )


def clean_genre_lists(spark: SparkSession, root: str) -> DataFrame:
    """Genre code arrays reduced to known codes, each once, ascending."""
    flat = flatten_api_pages(spark, root)
    return flat.select("response_id", "position", known_codes_sorted(F.col("genre_ids"), list(GENRE_NAMES)).alias("genre_codes"))


def overview_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Total number of words over all harvested overviews (not per word)."""
    flat = flatten_api_pages(spark, root).select("overview")
    return flat.agg(
        F.count("overview").cast("bigint").alias("overviews"),
        F.coalesce(F.sum(word_total(F.col("overview"))), F.lit(0)).cast("bigint").alias("words"),
    )


def top_overview_words(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The most frequent words of all overviews with exact counts, in any case; ties in code point order."""
    words = flatten_api_pages(spark, root).select(F.explode(word_tokens(F.col("overview"))).alias("word"))
    counts = words.groupBy(F.lower("word").alias("word")).agg(F.count("*").alias("occurrences"))
    return top_k(counts, [F.col("occurrences").desc(), F.col("word").asc()], k).select("rank", "word", "occurrences")


def kept_items(items: DataFrame) -> DataFrame:
    """Items of the pages read from 1 upward, stopping before the first page
    that is missing, failed or empty.

    A page is good exactly when it produced at least one item, so the rule
    needs only the distinct (run, feed, request, page) keys of the items - a
    tiny, map-side-reduced table.  Its contiguous prefix per request sequence
    (at most the API's page limit long) gives the last page to keep; items
    are then filtered by a join on the sequence key, so page bodies are
    parsed once and never shuffled.
    """
    seq_cols = ["run_id", "feed", "request"]
    present = items.select(*seq_cols, "page").where(F.col("page") >= 1).distinct()
    seq = Window.partitionBy(*seq_cols).orderBy("page")
    last_ok = (
        present.withColumn("__expected", F.row_number().over(seq))
        .where(F.col("page") == F.col("__expected"))
        .groupBy(*seq_cols)
        .agg(F.max("page").alias("__last_ok"))
    )
    return items.join(last_ok, on=seq_cols, how="inner").where(F.col("page") <= F.col("__last_ok")).drop("__last_ok")


VALID_TITLE = r"[A-Za-z\s\p{Z}]"


def search_term(request: Column) -> Column:
    return F.regexp_extract(request, r"^query=(.*)$", 1)


def valid_title() -> Column:
    return F.col("title").isNotNull() & F.col("title").rlike(VALID_TITLE)


def found_by_search() -> Column:
    """The title contains the search term, and the release date is known and not after 2022."""
    return (
        F.lower(F.col("title")).contains(F.lower(search_term(F.col("request"))))
        & (F.coalesce(F.col("release_date"), F.lit("")) != "")
        & (F.regexp_extract(F.col("release_date"), r"^([0-9]{4})", 1).try_cast("int") <= 2022)
    )


def run_ingest_dates(resp: DataFrame) -> DataFrame:
    return resp.groupBy("run_id").agg(F.to_date(F.min("fetched_at")).alias("ingest_date"))


def detail_money(resp: DataFrame) -> DataFrame:
    """Per run and film id: budget and revenue of the latest successful
    (status 200) detail response; a NULL body gives NULL money."""
    det = resp.where((F.col("feed") == DETAIL_FEED) & (F.col("http_status") == 200)).select(
        "run_id", "request", "fetched_at", "body"
    )
    latest = latest_per_key(det, ["run_id", "request"], "fetched_at")
    doc = F.from_json(F.col("body"), DETAIL_SCHEMA)
    return latest.select("run_id", F.col("request").alias("id_text"), doc.budget.alias("budget"), doc.revenue.alias("revenue"))


def harvest_records(resp: DataFrame) -> DataFrame:
    """Harvested records: valid titles once per (run, feed, id), enriched."""
    items = kept_items(page_items(parsed_pages(resp).where(good_response())))
    items = items.where(valid_title() & ((F.col("feed") != SEARCH_FEED) | found_by_search()))
    first = first_per_key(items, ["run_id", "feed", "id"], [F.col("page").asc(), F.col("position").asc(), F.col("request").asc()])
    money = detail_money(resp)
    enriched = first.withColumn("id_text", F.col("id").cast("string")).join(money, on=["run_id", "id_text"], how="left")
    series = F.col("content_type") == "tv"
    enriched = enriched.withColumn("budget", F.when(~series, F.col("budget"))).withColumn(
        "revenue", F.when(~series, F.col("revenue"))
    )
    return enriched.join(run_ingest_dates(resp), on="run_id", how="left").select(
        "run_id", "ingest_date", "feed", *RECORD_COLS, "budget", "revenue"
    )


def harvest_live(
    spark: SparkSession,
    requests: DataFrame,
    fetch,
    responses_path: str,
    max_pages: int | None = None,
    rate_per_second: float = 1.0,
    tasks: int = 1,
) -> DataFrame:
    """Harvest runs against the live API: page every (run_id, feed, request)
    with the injected ``fetch``, land the page responses, fetch one detail
    per listed film of the run at the given overall rate, land those too, and
    return the harvested records computed from the landed responses.  Every
    response is written before it is used, so a retried task or a rerun
    never needs the API again for data already landed."""
    pages = land_responses(spark, fetch_pages(requests, fetch, max_pages), responses_path)
    runs = requests.select("run_id").distinct()
    run_pages = pages.join(runs, on="run_id", how="left_semi")
    items = kept_items(page_items(parsed_pages(run_pages).where(good_response())))
    film_ids = items.where(F.col("content_type") == "movie").select("run_id", F.col("id").alias("key"))
    land_responses(spark, fetch_by_key(film_ids, fetch, DETAIL_FEED, rate_per_second, tasks), responses_path)
    landed = spark.read.parquet(responses_path).join(runs, on="run_id", how="left_semi")
    return harvest_records(landed)


BRIEF_PAGE_SCHEMA = "results ARRAY<STRUCT<id BIGINT>>, total_pages INT"


def missing_requests(resp: DataFrame) -> DataFrame:
    """Pages and film details that the harvest runs in ``resp`` still lack.

    ``run_id, feed, request, page`` (null for a detail) and ``attempts``, how
    often it failed.  A paged request needs as many pages as its latest good page
    announces, or the first one while it has none.  Every film listed in a good
    page needs its details.
    """
    request = ["run_id", "feed", "request"]
    doc = F.when(good_response() & F.col("feed").isin(*PAGED_FEEDS), F.from_json("body", BRIEF_PAGE_SCHEMA))
    brief = materialize(
        resp.select(*request, "page", "fetched_at", F.coalesce(good_response(), F.lit(False)).alias("good"), doc.alias("doc")).select(
            *request, "page", "fetched_at", "good", F.col("doc.total_pages").alias("total_pages"), F.col("doc.results.id").alias("ids")
        )
    )
    newest = F.max(F.when(F.col("good"), F.struct("fetched_at", "total_pages")))
    paged = brief.where(F.col("feed").isin(*PAGED_FEEDS)).groupBy(*request).agg(F.coalesce(newest["total_pages"], F.lit(1)).alias("pages"))
    pages = paged.where("pages > 0").select(*request, F.explode(F.sequence(F.lit(1), "pages")).alias("page"))
    films = brief.where(F.col("feed") != SERIES_FEED).select("run_id", F.explode("ids").alias("id")).where("id is not null").distinct()
    details = films.select("run_id", F.lit(DETAIL_FEED).alias("feed"), F.col("id").cast("string").alias("request"), F.lit(None).cast("int").alias("page"))
    wanted = pages.unionByName(details).withColumn("wanted", F.lit(True))
    asked = wanted.unionByName(brief.select(*request, "page", "good"), allowMissingColumns=True)
    known = asked.groupBy(*request, "page").agg(
        F.bool_or("wanted").alias("wanted"), F.bool_or("good").alias("good"), F.count_if(~F.col("good")).alias("attempts")
    )
    return known.where(F.col("wanted") & ~F.coalesce("good", F.lit(False))).select(*request, "page", "attempts")


def resume_harvest(spark: SparkSession, root: str) -> DataFrame:
    """Every page and film detail still to fetch to complete the stored harvests."""
    return missing_requests(responses(spark, root).unionByName(read_table(spark, root, "search_responses")))


FOUND_SCHEMA = "results ARRAY<STRUCT<id BIGINT, title STRING, release_date STRING>>"


def term_yield(resp: DataFrame) -> DataFrame:
    """What each film search of a harvest run found: ``run_id, request, term, pages, films, first_films, only_films``.

    ``pages`` were read before the first one without results, by the latest good
    response of each.  ``films`` counts the films kept, ``first_films`` those that no
    other search of the run listed earlier (by page, position and request) and
    ``only_films`` those that none listed at all.
    """
    searches = resp.where(F.col("feed") == SEARCH_FEED)
    request = ["run_id", "request"]
    good = searches.where(good_response() & (F.col("page") >= 1)).select(
        *request, "page", F.struct("fetched_at", "response_id").alias("version"), F.from_json("body", FOUND_SCHEMA)["results"].alias("results")
    )
    pages = good.groupBy(*request, "page").agg(F.max_by("results", "version").alias("results")).where(F.size("results") > 0)
    in_turn = F.row_number().over(Window.partitionBy(*request).orderBy("page"))
    taken = materialize(pages.withColumn("turn", in_turn).where("page = turn").drop("turn"))
    items = taken.select(*request, "page", F.posexplode("results").alias("position", "item")).select(*request, "page", "position", "item.*")
    kept = items.where(valid_title() & found_by_search() & F.col("id").isNotNull())
    films = kept.groupBy(*request, "id").agg(F.min(F.struct("page", "position", "request")).alias("place"))
    # each film counts for the search that listed it first, which is the only one if there is no other
    firsts = films.groupBy("run_id", "id").agg(F.min("place")["request"].alias("request"), (F.count("*") == 1).cast("int").alias("only_films"))
    parts = [
        searches.select(*request).distinct(),
        taken.select(*request, F.lit(1).alias("pages")),
        films.select(*request, F.lit(1).alias("films")),
        firsts.select(*request, F.lit(1).alias("first_films"), "only_films"),
    ]
    counts = ["pages", "films", "first_films", "only_films"]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part, allowMissingColumns=True)
    total = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    return whole.groupBy(*request).agg(*total).select(*request, search_term(F.col("request")).alias("term"), *counts)


def search_term_yield(spark: SparkSession, root: str) -> DataFrame:
    """What each search term added to its harvest run, to decide which are worth searching again."""
    return term_yield(read_table(spark, root, "search_responses"))


def resume_live(spark: SparkSession, responses_path: str, fetch, rate_per_second: float = 1.0, tasks: int = 1) -> DataFrame:
    """Fetch what the stored harvests lack and store it beside them; return what is still missing.

    New pages may list films whose details are then missing, so call it until
    nothing more comes in."""
    plan = materialize(missing_requests(spark.read.parquet(responses_path)))
    return missing_requests(add_responses(spark, fetch_each(plan, fetch, rate_per_second, tasks), responses_path))


def harvest_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Harvested film and series records, one per (run, feed, id)."""
    return harvest_records(responses(spark, root))


def land_raw(df: DataFrame, raw_root: str, source: str, fmt: str, day_col: str) -> None:
    """Store records unchanged under ``<raw_root>/<source>/<fmt>/<day>``."""
    path = f"{raw_root.rstrip('/')}/{source}/{fmt}"
    writer = (
        clustered(df, [day_col]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day_col)
    )
    if fmt == "json":
        writer = writer.option("ignoreNullFields", False)
    getattr(writer, fmt)(path)


def harvest_feed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Harvested records per run and feed (the landing's record counts)."""
    return harvest_catalog(spark, root).groupBy("run_id", "ingest_date", "feed").agg(
        F.count(F.lit(1)).cast("bigint").alias("records")
    )


LANDED_SCHEMA = (
    "run_id BIGINT, feed STRING, id BIGINT, title STRING, original_title STRING, release_date STRING, "
    "popularity DOUBLE, vote_average DOUBLE, vote_count BIGINT, genre_ids ARRAY<BIGINT>, overview STRING, "
    "content_type STRING, budget BIGINT, revenue BIGINT, ingest_date DATE"
)


def land_harvest(spark: SparkSession, root: str, raw_root: str) -> DataFrame:
    """Land the harvested records as JSON by ingest date, every field
    included; returns them as read back."""
    land_raw(harvest_catalog(spark, root), raw_root, "filmapi", "json", "ingest_date")
    return spark.read.schema(LANDED_SCHEMA).json(f"{raw_root.rstrip('/')}/filmapi/json")


def number_within_groups(df: DataFrame, by: list[str], order: list[Column], name: str) -> DataFrame:
    """1-based position inside each ``by`` group, without sending a whole
    group to one task: a global range-partitioned numbering minus each
    group's first number (one row per group)."""
    numbered = dense_number(df, [*[F.col(c) for c in by], *order], "__g")
    starts = numbered.groupBy(*by).agg(F.min("__g").alias("__start"))
    return numbered.join(starts, on=by, how="inner").withColumn(
        name, (F.col("__g") - F.col("__start") + 1).cast("long")
    ).drop("__g", "__start")


CHUNK_RECORDS = 100
CHUNK_BYTES = 10 * 1024 * 1024


def json_chunks(records: DataFrame, size: int = CHUNK_RECORDS) -> DataFrame:
    """Records of each (run, feed) with their chunk number: every chunk holds
    ``size`` records except the last."""
    pos = number_within_groups(records, ["run_id", "feed"], [F.col("id")], "__pos")
    return pos.withColumn("chunk_no", (F.floor((F.col("__pos") - 1) / size) + 1).cast("int")).drop("__pos")


def land_json_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Chunk manifest: one row per (run, feed, chunk) with its record count."""
    chunks = json_chunks(harvest_catalog(spark, root))
    return chunks.groupBy("run_id", "feed", "chunk_no").agg(F.count(F.lit(1)).cast("int").alias("record_count"))


def write_json_chunks(spark: SparkSession, root: str, raw_root: str, max_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write one JSON-array file per chunk under the run's ingest date.  A
    chunk whose text would pass ``max_bytes`` is split into numbered parts
    instead of losing records."""
    chunks = json_chunks(harvest_catalog(spark, root))
    record = F.struct(*[c for c in chunks.columns if c != "chunk_no"])
    size = F.octet_length(F.to_json(record, {"ignoreNullFields": "false"})) + 1
    w = Window.partitionBy("run_id", "feed", "chunk_no").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    # a record opens a new part if it would take the current one past the limit; one byte is the array's own
    fill = F.aggregate(
        F.collect_list(size).over(w),
        F.struct(F.lit(0).alias("part"), F.lit(1).alias("used")),
        lambda at, more: F.when(
            (at["used"] > 1) & (at["used"] + more > max_bytes),
            F.struct((at["part"] + 1).alias("part"), (more + 1).alias("used")),
        ).otherwise(F.struct(at["part"].alias("part"), (at["used"] + more).alias("used"))),
    )
    parts = chunks.withColumn("part", fill["part"])
    return write_json_arrays(
        parts,
        f"{raw_root.rstrip('/')}/filmapi/json_chunks",
        ["run_id", "feed", "chunk_no", "part"],
        F.col("ingest_date").cast("string"),
        helper_cols=["chunk_no", "part"],
    )


def require_column(df: DataFrame, name: str) -> None:
    if name not in df.columns:
        raise ValueError(f"missing required column: {name}")


def ingest_parts(c: Column) -> list[Column]:
    return [F.year(c).alias("ingest_year"), F.month(c).alias("ingest_month"), F.dayofmonth(c).alias("ingest_day")]


def promote_movies(records: DataFrame) -> DataFrame:
    """Trusted animated films: genre 16 present, money NULLs set to 0."""
    require_column(records, "genre_ids")
    films = records.where((F.col("content_type") == "movie") & F.array_contains(F.col("genre_ids"), ANIMATION))
    return films.select(
        "run_id", "feed", "id", "title", "original_title", "release_date", "popularity", "vote_average", "vote_count",
        "genre_ids",
        F.coalesce(F.col("budget"), F.lit(0)).cast("bigint").alias("budget"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("bigint").alias("revenue"),
        "content_type",
        *ingest_parts(F.col("ingest_date")),
    )


def promote_api_movies(spark: SparkSession, root: str) -> DataFrame:
    """Trusted table of animated API films."""
    return promote_movies(harvest_catalog(spark, root))


def promote_series(records: DataFrame) -> DataFrame:
    require_column(records, "genre_ids")
    series = records.where((F.col("content_type") == "tv") & F.array_contains(F.col("genre_ids"), ANIMATION))
    return series.select(
        "run_id", "id", "title", "original_title", F.col("release_date").alias("first_air_date"), "popularity",
        "vote_average", "vote_count", "genre_ids", *ingest_parts(F.col("ingest_date")),
    )


def promote_api_series(spark: SparkSession, root: str) -> DataFrame:
    """Trusted table of animated API series, apart from films."""
    return promote_series(harvest_catalog(spark, root))


INGEST_PARTITIONS = ["ingest_year", "ingest_month", "ingest_day"]


def write_trusted_api(spark: SparkSession, root: str, trusted_root: str) -> None:
    """Harvested films and series as trusted tables."""
    write_trusted_records(harvest_catalog(spark, root), trusted_root)


def write_trusted_records(records: DataFrame, trusted_root: str) -> None:
    """Write films and series to separate trusted tables by ingest day,
    replacing only the days written."""
    base = trusted_root.rstrip("/")
    write_partitioned(promote_movies(records), f"{base}/api_movies", INGEST_PARTITIONS)
    write_partitioned(promote_series(records), f"{base}/api_series", INGEST_PARTITIONS)


def decode_genres(spark: SparkSession, root: str) -> DataFrame:
    """Readable genre names of each trusted film, in array order."""
    films = promote_api_movies(spark, root)
    return films.select("run_id", "feed", "id", decode_array(F.col("genre_ids")).alias("genres"))


# ---------------------------------------------------------------- games


def release_dates_from_search(gs: DataFrame, lo: int = 1996, hi: int = 2022) -> DataFrame:
    """One release date per searched term from search-result rows
    (term, position, game_name, first_release_date, searched_at): in the
    latest search with a qualifying result, the first qualifying result by
    position.  A result qualifies when its lower-cased name contains the
    lower-cased term and its UTC release year lies in [lo, hi]."""
    rel = epoch_to_date(F.col("first_release_date"))
    ok = (
        F.col("first_release_date").isNotNull()
        & F.lower(F.col("game_name")).contains(F.lower(F.col("term")))
        & F.year(rel).between(lo, hi)
    )
    q = gs.where(ok).withColumn("release_date", rel)
    best = first_per_key(q, ["term"], [F.col("searched_at").desc(), F.col("position").asc()])
    return best.select(F.col("term").alias("game"), "release_date", "game_name", "searched_at")


def harvest_release_dates(spark: SparkSession, root: str, lo: int = 1996, hi: int = 2022) -> DataFrame:
    """One release date per searched game title from the stored searches."""
    return release_dates_from_search(read_table(spark, root, "game_search"), lo, hi)


SEARCH_SCHEMA = "term STRING, position INT, game_name STRING, first_release_date BIGINT, searched_at TIMESTAMP_NTZ"


def search_games_live(terms: DataFrame, search, rate_per_second: float = 1.0, tasks: int = 1) -> DataFrame:
    """Search results for each distinct term through the injected
    ``search(term) -> [(game_name, first_release_date), ...]``, one call per
    term, the overall call rate split over ``tasks`` callers.  The rows have
    the layout of the stored search table, so
    :func:`release_dates_from_search` applies unchanged."""
    gap = tasks / rate_per_second if rate_per_second > 0 else 0.0

    def call(batches):
        last = 0.0
        for batch in batches:
            out = []
            for term in batch["term"]:
                wait = last + gap - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                last = time.monotonic()
                at = _dt.datetime.now()
                for pos, (name, released) in enumerate(search(term) or [], start=1):
                    out.append((term, pos, name, released, at))
            yield pd.DataFrame(out, columns=["term", "position", "game_name", "first_release_date", "searched_at"])

    return terms.select("term").distinct().repartition(tasks).mapInPandas(call, SEARCH_SCHEMA)


def land_release_dates(spark: SparkSession, root: str, raw_root: str, day: str) -> DataFrame:
    """Land (game, release_date) records as JSON in the raw zone for ``day``;
    returns them as read back."""
    rows = harvest_release_dates(spark, root).select("game", F.col("release_date").cast("string").alias("release_date"))
    path = f"{raw_root.rstrip('/')}/gameapi/json/{day}"
    rows.write.mode("overwrite").json(path)
    return spark.read.schema("game STRING, release_date DATE").json(path)


# ------------------------------------------------------------ DuckDB statements

HARVEST_RELEASE_DATES_SQL = """
WITH q AS (
  SELECT term, position, game_name, searched_at,
         CAST(DATE '1970-01-01' + to_days(CAST(floor(first_release_date / 86400) AS INTEGER)) AS DATE) AS release_date
  FROM game_search
  WHERE first_release_date IS NOT NULL AND contains(lower(game_name), lower(term))
)
SELECT term AS game, release_date, game_name, searched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY term ORDER BY searched_at DESC, position) AS rn
  FROM q WHERE year(release_date) BETWEEN 1996 AND 2022
) WHERE rn = 1"""
