"""Array and map expressions, all native (no Python per element)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Film genre codes of the film API and their names, in the API's listing order.
GENRE_NAMES: dict[int, str] = {
    28: "Action",
    12: "Adventure",
    16: "Animation",
    35: "Comedy",
    80: "Crime",
    99: "Documentary",
    18: "Drama",
    10751: "Family",
    14: "Fantasy",
    36: "History",
    27: "Horror",
    10402: "Music",
    9648: "Mystery",
    10749: "Romance",
    878: "Science Fiction",
    10770: "TV Movie",
    53: "Thriller",
    10752: "War",
    37: "Western",
}

# Label given to a genre code missing from the mapping.
UNKNOWN_GENRE = "Desconhecido"


def map_literal(mapping: Mapping, key_type: str = "bigint") -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k).cast(key_type), F.lit(v)]
    return F.create_map(*pairs)


def decode_array(c: Column, mapping: Mapping = GENRE_NAMES, default: str = UNKNOWN_GENRE, sep: str = ", ") -> Column:
    """Codes -> names in array order, repeats kept, unknown codes to
    ``default``, joined by ``sep``.  NULL array -> NULL; empty -> ''."""
    m = map_literal(mapping)
    names = F.transform(c, lambda x: F.coalesce(F.try_element_at(m, x), F.lit(default)))
    return F.when(c.isNotNull(), F.array_join(names, sep, default))


def known_codes_sorted(c: Column, known: list[int]) -> Column:
    """Keep known codes only, each once, ascending.  NULL array -> NULL."""
    allowed = F.array(*[F.lit(k).cast("bigint") for k in known])
    kept = F.filter(c, lambda x: x.isNotNull() & F.array_contains(allowed, x))
    return F.when(c.isNotNull(), F.array_sort(F.array_distinct(kept)))


def best_n_mean(values: Column, n: int, places: int = 2) -> tuple[Column, Column]:
    """The ``n`` largest values (descending) and their sum divided by ``n``
    even when fewer exist, rounded half-up."""
    best = F.slice(F.sort_array(values, asc=False), 1, n)
    total = F.aggregate(best, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    mean = F.round((total.cast("decimal(38,10)") / F.lit(n)), places).cast("double")
    return best, mean


def sum_delimited(c: Column, sep: str = ",", type_: str = "double") -> Column:
    """Sum of the numbers of a multi-valued text field; parts that are not
    numbers are skipped; NULL text gives NULL."""
    parts = F.transform(F.split(c, sep, -1), lambda x: F.trim(x).try_cast(type_))
    kept = F.filter(parts, lambda x: x.isNotNull())
    return F.when(c.isNotNull(), F.aggregate(kept, F.lit(0).cast(type_), lambda acc, x: acc + x))


def unnest_parallel(df, cols: list[str], index: str = "idx"):
    """Parallel arrays -> one row per position, with a 0-based index
    (shorter arrays give NULLs)."""
    zipped = F.arrays_zip(*[F.col(c) for c in cols])
    other = [c for c in df.columns if c not in cols]
    out = df.select(*other, F.posexplode(zipped).alias(index, "__z"))
    return out.select(*other, index, *[F.col(f"__z.{c}").alias(c) for c in cols])


def distinct_map_values(c: Column) -> Column:
    """Distinct values of a map column, sorted."""
    return F.array_sort(F.array_distinct(F.map_values(c)))
