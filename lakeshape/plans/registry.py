"""Drug-registry cleaning.

Registry files are Latin-1, ``;``-separated, with a padded header.  Lines
with too many fields are rejected (and reported), short lines are padded.
Cleaning folds accents (NFKD, non-ASCII removed, white space stripped),
keeps valid registrations and derives the expiry date, year and a slug.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.functions.dates import parse_dmy_date
from lakeshape.functions.text import fold_accents_latin1, slugify
from lakeshape.sources.tables import read_table
from lakeshape.sources.writers import export_csv, stamp_name

REGISTRY_FIELDS = [
    "product_type",
    "product_name",
    "registration_number",
    "process_number",
    "registration_expiry",
    "therapeutic_class",
    "registration_status",
]
HEADER_NAMES = [
    "PRODUCT_TYPE",
    "PRODUCT_NAME",
    "REGISTRATION_NUMBER",
    "PROCESS_NUMBER",
    "REGISTRATION_EXPIRY",
    "THERAPEUTIC_CLASS",
    "REGISTRATION_STATUS",
]
VALID_STATUS = "VALIDO"


def decoded_lines(lines: DataFrame, encoding: str = "ISO-8859-1") -> DataFrame:
    return lines.select("file_name", "line_no", F.decode(F.col("raw"), encoding).alias("line"))


def require_columns(columns: list[str], required: list[str]) -> None:
    """Raise ``ValueError`` naming the first required column that is missing."""
    for name in required:
        if name not in columns:
            raise ValueError(f"missing required column: {name}")


def check_headers(decoded: DataFrame, required: list[str] = HEADER_NAMES) -> None:
    """Header names are trimmed before use; every file's header must name
    all required columns, else ``ValueError`` names a missing one.  Only the
    missing names (at most the required count) reach the driver."""
    names = F.transform(F.split(F.col("line"), ";", -1), lambda x: F.trim(x))
    wanted = F.array(*[F.lit(n) for n in required])
    missing = (
        decoded.where(F.col("line_no") == 1)
        .select(F.explode(F.array_except(wanted, names)).alias("name"))
        .distinct()
        .collect()
    )
    if missing:
        found = {r["name"] for r in missing}
        require_columns([n for n in required if n not in found], required)


def registry_dedup_audit(rows: DataFrame) -> DataFrame:
    """Rows before and after removing repeated lines, and the difference."""
    counted = rows.groupBy(*REGISTRY_FIELDS).agg(F.count(F.lit(1)).alias("c"))
    return counted.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).cast("bigint").alias("rows_after"),
    ).withColumn("removed", F.col("rows_before") - F.col("rows_after"))


def clean_registry_rows(rows: DataFrame) -> DataFrame:
    """Fold, validate and enrich deduplicated registry rows."""
    distinct = rows.select(*REGISTRY_FIELDS).dropDuplicates(REGISTRY_FIELDS)
    folded = distinct.select(
        *[F.nullif(fold_accents_latin1(F.col(c)), F.lit("")).alias(c) for c in REGISTRY_FIELDS]
    )
    kept = folded.where(F.col("registration_status") == VALID_STATUS)
    expiry = parse_dmy_date(F.col("registration_expiry"))
    return kept.select(
        "product_type",
        "product_name",
        "registration_number",
        "process_number",
        expiry.alias("expiry_date"),
        F.year(expiry).alias("expiry_year"),
        "therapeutic_class",
        "registration_status",
        F.lit(True).alias("is_valid"),
        slugify(F.col("product_name")).alias("name_slug"),
    )
