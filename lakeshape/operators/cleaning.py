"""Reusable cleaning, conforming and stacking operators.

Each is a thin, declarative DataFrame transformation meant for
``DataFrame.transform``; all of them stay inside whole-stage code
generation (no Python per row).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep, order and rename columns (source name -> new name)."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def drop_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows lacking any of the required values."""
    return df.dropna(subset=list(cols))


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs per column (for example unknown money by 0)."""
    return df.fillna(dict(defaults))


def clean_headers(df: DataFrame) -> DataFrame:
    """Strip white space from column names."""
    return df.toDF(*[c.strip() for c in df.columns])


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Align types between sources; a value that does not convert is NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def coerce_numeric(df: DataFrame, col: str, type_: str = "int") -> tuple[DataFrame, DataFrame]:
    """(rows, rejects): ``col`` parsed as a number; text such as ``'4.7'``
    becomes an integer through double (truncating), unparsable non-NULL
    text is reported in the rejects and left out of the rows."""
    as_double = F.trim(F.col(col)).try_cast("double")
    parsed = F.when(as_double.isNotNull() & ~F.isnan(as_double), as_double).try_cast(type_)
    tagged = df.withColumn("__parsed", parsed)
    bad = F.col(col).isNotNull() & F.col("__parsed").isNull()
    rows = tagged.where(~bad).withColumn(col, F.col("__parsed")).drop("__parsed")
    rejects = tagged.where(bad).drop("__parsed")
    return rows, rejects


def decode_values(col: Column, mapping: Mapping[object, str], default: str) -> Column:
    """Code -> label; NULL and unknown codes give ``default``."""
    out = None
    for code, label in mapping.items():
        cond = col == F.lit(code)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def bucket_ranges(col: Column, ranges: Sequence[tuple[int, int, str]]) -> Column:
    """Label of the first inclusive (lo, hi) range holding the value; else NULL."""
    out = None
    for lo, hi, label in ranges:
        cond = col.between(lo, hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def tag_by_keywords(text: Column, rules: Sequence[tuple[int, str, str]]) -> Column:
    """struct(id, label) of the first rule, in rule order, whose keyword
    occurs in ``text``; NULL when none does."""
    out = None
    for rid, keyword, label in rules:
        val = F.struct(F.lit(rid).alias("id"), F.lit(label).alias("label"))
        cond = text.contains(keyword)
        out = F.when(cond, val) if out is None else out.when(cond, val)
    return out


def unify_variants(df: DataFrame, discriminator: str, value: str, mapping: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Take each target column from one field for rows whose
    ``discriminator`` equals ``value`` and from another field otherwise:
    ``mapping`` is target -> (field when equal, field otherwise)."""
    is_v = F.col(discriminator) == value
    return df.withColumns({t: F.when(is_v, F.col(a)).otherwise(F.col(b)) for t, (a, b) in mapping.items()})


def union_all(frames: Mapping[str, DataFrame], source_col: str = "source") -> DataFrame:
    """Concatenate feeds by column name, keeping duplicates, each row tagged
    with its feed."""
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [df.withColumn(source_col, F.lit(name)) for name, df in frames.items()],
    )


def union_aligned(frames: Sequence[DataFrame], distinct: bool = True) -> DataFrame:
    """Union by name, adding missing columns as NULL, optionally distinct."""
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return out.distinct() if distinct else out


def sql_over_views(spark: SparkSession, views: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Name DataFrames as temporary views and run a SQL query over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
