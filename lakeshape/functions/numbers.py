"""Parsing numbers out of decorated or untrusted text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_int_text(c: Column, type_: str = "int") -> Column:
    """Spaces trimmed, then an optionally signed run of digits; else NULL."""
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast(type_))


def parse_decimal_text(c: Column, type_: str = "double") -> Column:
    """Spaces trimmed, then a plain decimal number (``12``, ``-3.5``, ``.5``);
    anything else, such as ``N/A``, ``\\N`` or ``1d``, gives NULL."""
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"), t.try_cast(type_))


def parse_installs(c: Column) -> Column:
    """Install counts such as ``10,000+``: delete every ``,`` and one trailing
    ``+``; the rest must be only digits, else NULL."""
    t = F.regexp_replace(F.regexp_replace(c, ",", ""), r"\+$", "")
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def parse_digits(c: Column, type_: str = "bigint") -> Column:
    """Text made only of digits -> integer; anything else gives NULL."""
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast(type_))


def parse_price(c: Column) -> Column:
    """``0`` -> 0; ``$`` + digits with an optional ``.`` and up to two
    decimals -> that amount; anything else NULL.  DECIMAL(10,2)."""
    amount = F.regexp_extract(c, r"^\$([0-9]+(\.[0-9]{0,2})?)$", 1)
    return (
        F.when(c == "0", F.lit(0).cast("decimal(10,2)"))
        .when(c.rlike(r"^\$[0-9]+(\.[0-9]{0,2})?$"), amount.try_cast("decimal(10,2)"))
    )


def to_money(c: Column, precision: int = 10, scale: int = 2) -> Column:
    """Floating money -> DECIMAL rounded half-up."""
    return F.round(c.cast(f"decimal(38,{scale + 6})"), scale).cast(f"decimal({precision},{scale})")
