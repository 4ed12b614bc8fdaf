"""Text expressions: match keys, accent folding, tokens, hashing."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Characters Python's str.strip() removes that Java's \s does not cover.
_EDGE_WS = r"[\s\x1c-\x1f]"


def match_key(c: Column) -> Column:
    """Normalised match key: spaces trimmed at both ends, then lower-cased.

    ``trim`` removes spaces only; inner spaces and accents are kept.
    """
    return F.lower(F.trim(c))


def strip_ws(c: Column) -> Column:
    """Strip leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(c, rf"^{_EDGE_WS}+|{_EDGE_WS}+$", "")


def blank_to_null(c: Column) -> Column:
    """Trim spaces; an empty result becomes NULL."""
    return F.nullif(F.trim(c), F.lit(""))


def _fold_char(ch: str) -> str:
    return unicodedata.normalize("NFKD", ch).encode("ascii", "ignore").decode("ascii")


def _latin1_fold_plan() -> tuple[str, str, list[tuple[str, str]]]:
    """Folding of the Latin-1 range, derived from Unicode NFKD.

    Returns the ``translate`` source and target for characters that fold to
    one ASCII character or to nothing, and a list of (char, replacement) for
    the few that fold to several characters (such as the vulgar fractions).
    """
    src, dst, multi = [], [], []
    deleted = []
    for code in range(0x80, 0x100):
        ch = chr(code)
        folded = _fold_char(ch)
        if len(folded) == 1:
            src.append(ch)
            dst.append(folded)
        elif not folded:
            deleted.append(ch)
        else:
            multi.append((ch, folded))
    # translate() deletes source characters that have no target position
    return "".join(src) + "".join(deleted), "".join(dst), multi


_LATIN1_SRC, _LATIN1_DST, _LATIN1_MULTI = _latin1_fold_plan()


def fold_accents_latin1(c: Column) -> Column:
    """NFKD-fold text whose characters all lie in U+0000..U+00FF (text decoded
    from Latin-1): decompose, delete every non-ASCII character, strip white
    space.  Runs as native expressions: one ``translate`` plus a replace for
    each multi-character folding, so ``'ß'`` vanishes and ``'½'`` becomes ``'12'``.
    """
    out = c
    for ch, rep in _LATIN1_MULTI:
        out = F.replace(out, F.lit(ch), F.lit(rep))
    out = F.translate(out, _LATIN1_SRC, _LATIN1_DST)
    out = F.regexp_replace(out, r"[^\x00-\x7f]", "")
    return strip_ws(out)


@pandas_udf(StringType())
def _fold_unicode(s: pd.Series) -> pd.Series:
    return s.map(
        lambda v: None if v is None else unicodedata.normalize("NFKD", v).encode("ascii", "ignore").decode("ascii").strip(),
        na_action="ignore",
    )


def fold_accents(c: Column, latin1_only: bool = False) -> Column:
    """Full-Unicode NFKD folding (Arrow-batched pandas UDF), or the native
    Latin-1 plan when the text is known to come from Latin-1 bytes."""
    return fold_accents_latin1(c) if latin1_only else _fold_unicode(c)


def slugify(c: Column) -> Column:
    """Lower-case and turn every space into ``_``."""
    return F.translate(F.lower(c), " ", "_")


WORD_PATTERN = r"[\p{L}\p{N}_-]+"


def word_tokens(c: Column) -> Column:
    """Maximal runs of Unicode letters, digits, ``_`` or ``-``; case kept."""
    return F.regexp_extract_all(c, F.lit(WORD_PATTERN), 0)


def word_total(c: Column) -> Column:
    """Number of word tokens in a text (NULL text gives NULL)."""
    return F.when(c.isNotNull(), F.size(word_tokens(c)))


def count_plain_vowels(c: Column) -> Column:
    """Count of unaccented vowels of either case."""
    return F.when(c.isNotNull(), F.regexp_count(c, F.lit("[aeiouAEIOU]")).cast("int"))


def sha1_hex(c: Column) -> Column:
    """Hex SHA-1 of the UTF-8 bytes; an unsalted hash is a pseudonym only."""
    return F.sha1(c.cast("binary"))
