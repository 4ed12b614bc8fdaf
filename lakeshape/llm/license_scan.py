"""Licence texts in documents, found by votes for diagonals.

The hashes of all rolling word pairs of a document are joined to the places they
have in the templates.  Where the whole run of words agrees, it votes for a
diagonal: its place in the document minus its place in the template.  An
unchanged passage puts all its votes on one diagonal, an edited one on a few
neighbouring ones, which are merged to a candidate.  The candidate is then
verified word by word: it must have enough of the template's words and all
those that name the licence and its version.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshape.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words in a row that make a vote, for notices and for long texts; a phrase of two votes as a whole.
NOTICE_RUN, TEXT_RUN, LONG = 2, 3, 25
#: Phrases that count wherever their words stand in a row, by label.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}


@dataclass(frozen=True)
class Template:
    """A licence text or notice; ``name`` is the part of it that tells it from others, if any."""

    label: str
    text: str
    name: str = ""


#: Notices and grants of common licences.
TEMPLATES = (
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Template("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Template("lgpl-2.1", "licensed under the gnu lesser general public license version 2 1", "lesser general public license version 2 1"),
    Template("lgpl-3.0", "licensed under the gnu lesser general public license version 3", "lesser general public license version 3"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    Template(
        "gpl-2.0",
        "redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
        "version 2 of the license",
    ),
    Template(
        "gpl-3.0",
        "redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
        "version 3 of the license",
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met "
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    ),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies",
        "with or without fee",
    ),
    Template(
        "mit-text",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software "
        "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense "
        "and or sell copies of the software",
        "free of charge to any person obtaining a copy",
    ),
)


def words_of(text: str) -> list[str]:
    return [w for w in re.split(NO_WORD, text.translate(str.maketrans(UPPER, LOWER))) if w]


def template_runs(spark: SparkSession, phrases: dict[str, str], templates: tuple[Template, ...]) -> DataFrame:
    """Each run of words with its place ``at``, and the template's size and the places of its name."""
    rows = []
    given = [(True, Template(label, text, text)) for label, text in phrases.items()] + [(False, t) for t in templates]
    for number, (is_base, template) in enumerate(given):
        words, name = words_of(template.text), words_of(template.name)
        if len(words) < 2:
            raise ValueError(f"template {template.label} needs two words or more")
        starts = [i for i in range(len(words)) if words[i : i + len(name)] == name]
        if not starts:
            raise ValueError(f"template {template.label} lacks its name")
        size = TEXT_RUN if len(words) >= LONG else NOTICE_RUN
        about = (number, template.label, is_base, len(words), size, [*range(starts[0], starts[0] + len(name))])
        rows += [(*about, i, *words[i : i + size], *[None] * (TEXT_RUN - size)) for i in range(len(words) - size + 1)]
    columns = "template int, label string, is_base boolean, length int, size int, name array<int>, at int, w0 string, w1 string, w2 string"
    return spark.createDataFrame(rows, columns)


def diagonal_votes(docs: DataFrame, runs: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, template, diagonal, places``: different places of the template that voted for the diagonal.

    Hashes of word pairs find the places and the words themselves are compared,
    so no two different runs are taken for one another.  The templates are few
    and travel to the documents.
    """
    after = lambda n: F.slice("words", n + 1, F.size("words"))
    met = docs.select(*keys, F.posexplode(F.arrays_zip("words", after(1).alias("b"), after(2).alias("c"))).alias("place", "run"))
    met = met.select(*keys, "place", F.col("run.words").alias("a"), F.col("run.b").alias("b"), F.col("run.c").alias("c"))
    met = met.withColumn("pair", F.xxhash64("a", "b"))
    same = (F.col("w0") == F.col("a")) & (F.col("w1") == F.col("b")) & (F.col("w2").isNull() | (F.col("w2") == F.col("c")))
    runs = runs.select("template", "at", "w0", "w1", "w2", F.xxhash64("w0", "w1").alias("pair"))
    votes = met.join(F.broadcast(runs), "pair").where(same)
    return votes.groupBy(*keys, "template", (F.col("place") - F.col("at")).alias("diagonal")).agg(F.collect_set("at").alias("places"))


def merged_diagonals(votes: DataFrame, keys: list[str], slack: int = 3) -> DataFrame:
    """Join diagonals at most ``slack`` apart; the places of all of them count together."""
    order = Window.partitionBy(*keys, "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > slack, F.lit(True))
    bands = votes.withColumn("apart", apart.cast("int")).withColumn("band", F.sum("apart").over(order))
    # a template has few places, however many diagonals are merged
    places = bands.select(*keys, "template", "band", "diagonal", F.explode("places").alias("at"))
    return places.groupBy(*keys, "template", "band").agg(F.min("diagonal").alias("diagonal"), F.collect_set("at").alias("places")).drop("band")


def verified(candidates: DataFrame, runs: DataFrame, least: float) -> DataFrame:
    """``candidates`` that have the template's name and at least a share of its words, with that ``share``."""
    templates = runs.select("template", "label", "is_base", "length", "size", "name").distinct()
    covered = F.array_distinct(F.flatten(F.transform("places", lambda at: F.sequence(at, at + F.col("size") - 1))))
    found = candidates.join(F.broadcast(templates), "template").withColumn("covered", covered)
    found = found.withColumn("share", F.size("covered") / F.col("length"))
    return found.where((F.size(F.array_except("name", "covered")) == 0) & (F.col("share") >= least))


def scan_licences(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: tuple[Template, ...] = TEMPLATES, least: float = 0.6) -> DataFrame:
    """Phrases and licences in every document.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score``.  ``n_base`` counts the places of all phrases,
    ``first_word`` and ``last_word`` are the first and last of them.  ``labels``
    adds the templates of which the document has the name and a share of
    ``least`` or more of the words, and ``score`` is the largest such share (1 for
    a phrase, 0 if nothing is found).  A-Z are lower-cased; words
    are runs of ASCII letters and digits and of all characters beyond ASCII.
    Phrases and templates have two words or more.  Null texts have no words.
    Each row is judged by its own text, so rows that repeat a doc_id don't
    change each other's findings, and a null doc_id has findings too.
    """
    words = F.array_remove(F.split(F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER), NO_WORD), "")
    keys = ["id", "content"]
    docs = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("content"), words.alias("words"))
    runs = template_runs(docs.sparkSession, phrases, templates)
    # a phrase must stand on one diagonal, without merging
    votes = diagonal_votes(docs, runs, keys)
    base = F.col("template") < len(phrases)
    found = verified(votes.where(base), runs, 1.0).unionByName(verified(merged_diagonals(votes.where(~base), keys), runs, least))
    place = F.when(F.col("is_base"), F.col("diagonal"))
    found = found.groupBy(*keys).agg(
        F.count(place).alias("n_base"),
        F.min(place).cast("long").alias("first_word"),
        F.max(place).cast("long").alias("last_word"),
        F.concat_ws(",", F.array_sort(F.collect_set(F.when(F.col("is_base"), F.col("label"))))).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.collect_set("label"))).alias("labels"),
        F.max("share").alias("score"),
    )
    found = found.withColumnsRenamed({"id": "found_id", "content": "found_content"})
    whole = docs.select(*keys, F.size("words").cast("long").alias("n_words"))
    whole = whole.join(found, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("content") == F.col("found_content")), "left")
    whole = whole.select(F.col("id").alias("doc_id"), "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    return whole.fillna(0, ["n_base"]).fillna(0.0, ["score"]).fillna("", ["base_labels", "labels"])


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and texts in all documents."""
    return scan_licences(read_table(spark, root, "documents"))
