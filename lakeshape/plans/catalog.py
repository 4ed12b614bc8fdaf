"""Raw and Trusted zones of the local film catalogue.

Catalogue archives were landed as pipe-separated text files under
``raw/local/csv/<kind>/<yyyy>/<mm>/<dd>/<name>``; ``catalog_csv_lines`` holds
their lines.  Files are routed by a keyword in their name, film files are
read with a fixed positional schema and promoted to a trusted table of
animated films.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshape.functions.dates import path_date_parts
from lakeshape.functions.numbers import parse_decimal_text, parse_int_text
from lakeshape.sources.tables import read_table
from lakeshape.sources.writers import write_parquet, write_partitioned

CATALOG_FIELDS = [
    ("id", "text"),
    ("title", "text"),
    ("original_title", "text"),
    ("release_year", "int"),
    ("runtime_minutes", "int"),
    ("genre", "text"),
    ("vote_average", "float"),
    ("vote_count", "int"),
]
CATALOG_COLS = [n for n, _ in CATALOG_FIELDS]
CATALOG_DDL = (
    "id STRING, title STRING, original_title STRING, release_year INT, runtime_minutes INT, "
    "genre STRING, vote_average FLOAT, vote_count INT"
)
FILM_PREFIX = "raw/local/csv/movies/"
SERIES_PREFIX = "raw/local/csv/series/"

# Routing rules, tried in order on the lower-cased file name: keyword, route.
ROUTES = [("movies", "movies"), ("series", "series")]
# Genre spellings that mark an animated title, matched on lower-cased text.
ANIMATION_KEYWORDS = ["animation", "animação"]


def catalog_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_csv_lines")


def parse_catalog_rows(lines: DataFrame) -> DataFrame:
    """Split data lines on '|' and type each field by position; unparsable
    numbers and empty text become NULL, other text is kept exactly."""
    data = lines.where(F.col("line_no") > 1).select("file_path", "line_no", F.split(F.col("line"), r"\|", -1).alias("f"))
    cols = []
    for i, (name, kind) in enumerate(CATALOG_FIELDS):
        raw = F.try_element_at(F.col("f"), F.lit(i + 1))
        if kind == "text":
            cols.append(F.nullif(raw, F.lit("")).alias(name))
        elif kind == "int":
            cols.append(parse_int_text(raw).alias(name))
        else:
            cols.append(parse_decimal_text(raw, "float").alias(name))
    return data.select("file_path", "line_no", *cols, *path_date_parts(F.col("file_path")))


def csv_lines(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of the CSV files under ``prefix``."""
    return lines.where(F.col("file_path").startswith(prefix) & F.col("file_path").endswith(".csv"))


def read_catalog_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every dated folder of film files read with the positional schema."""
    return parse_catalog_rows(csv_lines(catalog_lines(spark, root), FILM_PREFIX))


def is_animated(genre: Column) -> Column:
    """Whether genre text names animation in one of its spellings."""
    return reduce(or_, (F.lower(genre).contains(word) for word in ANIMATION_KEYWORDS))


def promote_catalog_rows(rows: DataFrame) -> DataFrame:
    trimmed = rows.select(
        *[
            (F.nullif(F.trim(F.col(n)), F.lit("")) if kind == "text" else F.col(n)).alias(n)
            for n, kind in CATALOG_FIELDS
        ]
    ).withColumn("genre", F.lower(F.col("genre")))
    return trimmed.where(is_animated(F.col("genre"))).dropDuplicates(CATALOG_COLS)


def promote_catalog_csv(spark: SparkSession, root: str) -> DataFrame:
    """Trusted animated catalogue films: trimmed, blanks NULL, exact repeats
    removed, genre lower-cased."""
    return promote_catalog_rows(read_catalog_csv(spark, root))


LANDED_CSV = "raw/local/csv/"
MISSING_CELLS = ["", "N/A", r"\N"]
#: Types from narrow to wide; each holds all values of those before it.
CELL_TYPES = ["void", "int", "bigint", "double", "string"]


def landed_cells(lines: DataFrame) -> DataFrame:
    """Trimmed cells of pipe-separated lines with their position from 1; missing ones are null."""
    cells = lines.select("file_path", "line_no", F.posexplode(F.split("line", r"\|", -1)).alias("at", "cell"))
    cell = F.trim("cell")
    return cells.select("file_path", "line_no", (F.col("at") + 1).alias("position"), cell.alias("text"), F.when(~cell.isin(MISSING_CELLS), cell).alias("cell"))


def column_types(lines: DataFrame) -> DataFrame:
    """Name, narrowest fitting type and number of missing cells of every column of each file.

    The widest type that any cell needs is the type of its column, so partial
    results merge in any order and one pass over the lines is enough.
    """
    cell, whole = F.col("cell"), F.col("cell").rlike(r"^[+-]?[0-9]+$")
    needs = (
        F.when(cell.isNull(), 0)
        .when(whole & cell.try_cast("int").isNotNull(), 1)
        .when(whole & cell.try_cast("bigint").isNotNull(), 2)
        .when(cell.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"), 3)
        .otherwise(4)
    )
    header = F.col("line_no") == 1
    columns = landed_cells(lines).groupBy("file_path", "position").agg(
        F.max(F.when(header, F.col("text"))).alias("column_name"),
        F.max(F.when(~header, needs)).alias("type"),
        F.count_if(~header & cell.isNotNull()).alias("filled"),
        F.count_if(~header).alias("cells"),
    )
    # every line has a first cell; a line that is too short lacks the others
    data_lines = F.max("cells").over(Window.partitionBy("file_path"))
    types = F.array(*map(F.lit, CELL_TYPES))[F.coalesce("type", F.lit(0))]
    columns = columns.select("file_path", "position", "column_name", types.alias("type"), (data_lines - F.col("filled")).alias("missing"))
    return columns.where(F.col("column_name").isNotNull())


def infer_catalog_types(spark: SparkSession, root: str) -> DataFrame:
    """Column types of every landed catalogue file, found from its cells."""
    return column_types(csv_lines(catalog_lines(spark, root), LANDED_CSV))


def load_inferred(lines: DataFrame, file_path: str) -> DataFrame:
    """One landed file as a table with the types that fit its cells; missing cells are null."""
    own = lines.where(F.col("file_path") == file_path)
    # one row for each column of the file
    columns = column_types(own).orderBy("position").collect()
    cells = F.split("line", r"\|", -1)
    values = []
    for c in columns:
        cell = F.trim(F.get(cells, F.lit(c.position - 1)))
        type_ = "string" if c.type == "void" else c.type
        values.append(F.when(~cell.isin(MISSING_CELLS), cell).cast(type_).alias(c.column_name))
    return own.where("line_no <> 1").select("line_no", *values)


def write_trusted_catalog(df: DataFrame, path: str) -> None:
    """Replace a trusted catalogue table (schema declared, not inferred)."""
    schema_cols = [F.col(c.split()[0]).cast(c.split()[1]) for c in CATALOG_DDL.split(", ")]
    write_parquet(df.select(*schema_cols), path)


def file_name_of(path):
    return F.regexp_extract(path, r"([^/]*)$", 1)


def route_of(name):
    lowered = F.lower(name)
    route = None
    for kw, target in ROUTES:
        cond = lowered.contains(kw)
        route = F.when(cond, F.lit(target)) if route is None else route.when(cond, F.lit(target))
    return F.when(lowered.endswith(".csv"), route)


def landing_date(path: Column) -> Column:
    """The date that a file's year, month and day folders spell, or NULL."""
    return F.try_to_date(F.regexp_extract(path, r"/([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$", 1), "yyyy/MM/dd")


def file_manifest(lines: DataFrame) -> DataFrame:
    """One row per landed file: route (NULL when skipped), ingest date, line
    counts.  A per-file aggregate; file content is never touched."""
    per_file = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.count_if((F.col("line_no") > 1) & (F.trim(F.col("line")) != "")).cast("bigint").alias("data_lines"),
    )
    name = file_name_of(F.col("file_path"))
    day = landing_date(F.col("file_path"))
    return per_file.select("file_path", route_of(name).alias("route"), day.alias("ingest_date"), "line_count", "data_lines")


def route_archive_members(spark: SparkSession, root: str) -> DataFrame:
    """Routed catalogue files with their route, ingest date and line counts."""
    return file_manifest(catalog_lines(spark, root)).where(F.col("route").isNotNull())


def catalog_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every landed catalogue file, routed or skipped, with the reason."""
    m = file_manifest(catalog_lines(spark, root))
    name = F.lower(file_name_of(F.col("file_path")))
    reason = (
        F.when(F.col("route").isNotNull(), F.lit("routed"))
        .when(~name.endswith(".csv"), F.lit("not csv"))
        .otherwise(F.lit("no route keyword"))
    )
    return m.select("file_path", "route", "ingest_date", "line_count", "data_lines", reason.alias("status"))


LANDED_LINES = "file_path STRING, line_no INT, line STRING, kind STRING, ingest_date DATE"


def land_catalog(spark: SparkSession, root: str, dst: str) -> DataFrame:
    """Land all film and series files by kind and ingest date; returns the
    lines as read back.

    Lines stay unchanged and carry their file and number, so many tasks can
    share a large file and it can still be put together again.
    """
    lines = catalog_lines(spark, root).select("file_path", "line_no", "line")
    kinds = [csv_lines(lines, prefix).withColumn("kind", F.lit(kind)) for kind, prefix in (("movies", FILM_PREFIX), ("series", SERIES_PREFIX))]
    landed = kinds[0].unionByName(kinds[1]).withColumn("ingest_date", landing_date(F.col("file_path")))
    write_partitioned(landed, dst, ["kind", "ingest_date"])
    return spark.read.schema(LANDED_LINES).parquet(dst)


def land_routed_files(spark: SparkSession, root: str, dst: str) -> DataFrame:
    """Copy each routed file, lines unchanged and in order, under
    ``<dst>/route=<route>/ingest_date=<day>/file=<name>``; returns the
    manifest of routed and skipped files.

    Lines are clustered by file so each file's lines are written by one
    task, sorted by line number.
    """
    lines = catalog_lines(spark, root)
    manifest = file_manifest(lines)
    routed = lines.join(manifest.where(F.col("route").isNotNull()).select("file_path", "route", "ingest_date"), "file_path")
    out = routed.select(
        "route", F.col("ingest_date").cast("string").alias("ingest_date"), file_name_of(F.col("file_path")).alias("file"),
        "line_no", F.col("line").alias("value"),
    )
    (
        out.repartition("route", "ingest_date", "file")
        .sortWithinPartitions("route", "ingest_date", "file", "line_no")
        .drop("line_no")
        .write.mode("overwrite")
        .partitionBy("route", "ingest_date", "file")
        .text(dst)
    )
    return manifest.withColumn("skipped", F.col("route").isNull())


# ------------------------------------------------------------ DuckDB statements

_INT_FIELD = "CASE WHEN regexp_full_match(trim(f[{i}]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[{i}]) AS INTEGER) END"
_NUM_FIELD = (
    "CASE WHEN regexp_full_match(trim(f[{i}]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(trim(f[{i}]) AS FLOAT) END"
)
_PATH_PART = "CAST(regexp_extract(file_path, '/([0-9]{{4}})/([0-9]{{2}})/([0-9]{{2}})/[^/]*$', {g}) AS INTEGER)"

READ_CATALOG_CSV_SQL = f"""
SELECT file_path, line_no,
       NULLIF(f[1], '') AS id, NULLIF(f[2], '') AS title, NULLIF(f[3], '') AS original_title,
       {_INT_FIELD.format(i=4)} AS release_year, {_INT_FIELD.format(i=5)} AS runtime_minutes,
       NULLIF(f[6], '') AS genre, {_NUM_FIELD.format(i=7)} AS vote_average, {_INT_FIELD.format(i=8)} AS vote_count,
       {_PATH_PART.format(g=1)} AS ingest_year, {_PATH_PART.format(g=2)} AS ingest_month, {_PATH_PART.format(g=3)} AS ingest_day
FROM (SELECT file_path, line_no, string_split(line, '|') AS f FROM catalog_csv_lines
      WHERE starts_with(file_path, 'raw/local/csv/movies/') AND ends_with(file_path, '.csv') AND line_no > 1)
"""

ROUTE_ARCHIVE_MEMBERS_SQL = """
WITH files AS (
  SELECT file_path, lower(regexp_extract(file_path, '([^/]*)$', 1)) AS name, count(*) AS line_count,
         count(*) FILTER (WHERE line_no > 1 AND trim(line) <> '') AS data_lines
  FROM catalog_csv_lines GROUP BY file_path
)
SELECT file_path,
       CASE WHEN name LIKE '%movies%' THEN 'movies' ELSE 'series' END AS route,
       CAST(strptime(regexp_extract(file_path, '/([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE) AS ingest_date,
       line_count, data_lines
FROM files WHERE ends_with(name, '.csv') AND (name LIKE '%movies%' OR name LIKE '%series%')
"""

PROMOTE_CATALOG_CSV_SQL = f"""
WITH r AS ({READ_CATALOG_CSV_SQL}),
t AS (
  SELECT NULLIF(trim(id), '') AS id, NULLIF(trim(title), '') AS title, NULLIF(trim(original_title), '') AS original_title,
         release_year, runtime_minutes, lower(NULLIF(trim(genre), '')) AS genre, vote_average, vote_count
  FROM r
)
SELECT DISTINCT * FROM t WHERE contains(genre, 'animation') OR contains(genre, 'animação')
"""

CATALOG_FILE_MANIFEST_SQL = """
WITH files AS (
  SELECT file_path, lower(regexp_extract(file_path, '([^/]*)$', 1)) AS name, count(*) AS line_count,
         count(*) FILTER (WHERE line_no > 1 AND trim(line) <> '') AS data_lines
  FROM catalog_csv_lines GROUP BY file_path
),
routed AS (
  SELECT *, CASE WHEN NOT ends_with(name, '.csv') THEN NULL WHEN name LIKE '%movies%' THEN 'movies'
                 WHEN name LIKE '%series%' THEN 'series' END AS route
  FROM files
)
SELECT file_path, route,
       TRY_CAST(strptime(regexp_extract(file_path, '/([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE) AS ingest_date,
       line_count, data_lines,
       CASE WHEN route IS NOT NULL THEN 'routed' WHEN NOT ends_with(name, '.csv') THEN 'not csv' ELSE 'no route keyword' END AS status
FROM routed
"""
