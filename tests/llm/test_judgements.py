"""Grades, url verdicts, fingerprints, licences and neighbours against plain restatements."""

import functools
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lakeshape.llm import license_scan, neighbours, order_fingerprints, quality_grades, url_trust
from lakeshape.sources.tables import read_table


def test_grades_hold_on_unseen_documents(spark, root):
    larger = root.replace("sf0.01", "sf0.1")
    docs, labels = read_table(spark, larger, "documents"), read_table(spark, larger, "labels")
    grades = quality_grades.label_grades(labels)
    model = quality_grades.train_grades(docs, grades.where("doc_id % 4 <> 0"))
    unseen = grades.where("doc_id % 4 = 0")
    rows = quality_grades.grade_documents(docs.join(unseen, "doc_id", "left_semi"), model).join(unseen, "doc_id").collect()
    kept = [r.top_probability >= 0.5 for r in rows]
    assert np.mean([k == (r.grade == quality_grades.GOOD) for k, r in zip(kept, rows)]) > 0.95
    means = [np.mean([r.expected_grade for r in rows if r.grade == g]) for g in range(3)]
    assert means == sorted(means)
    langs = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    caught = {lang: [not k for k, r in zip(kept, rows) if r.grade == quality_grades.TOXIC and langs[r.doc_id] == lang] for lang in {*langs.values()}}
    assert all(np.mean(c) >= 0.75 for c in caught.values() if c), caught
    assert np.mean([k for k, r in zip(kept, rows) if r.grade == quality_grades.GOOD]) > 0.98


def test_good_documents_keep_all_columns(spark):
    rows = [(1, "fine words here", 5, None), (2, None, None, "x"), (3, "", 1, "y"), (3, "", 1, "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, grade int, quality string")
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert sorted(quality_grades.good_documents(docs, none).collect()) == sorted(docs.collect())
    one = spark.createDataFrame([(1, 1, 0), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    assert quality_grades.good_documents(docs, one).columns == docs.columns
    assert quality_grades.grade_documents(docs.limit(0), quality_grades.train_grades(docs, quality_grades.label_grades(one))).count() == 0


def test_url_parts_and_rules(spark):
    urls = {
        "http://EXAMPLE.com/en/a?b=/c": ("example.com", "/en/a", "example.com/en/", "block"),
        "https://www.example.com/en/#x": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "x://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/es/1": ("a.net", "/es/1", "net/es/", "block"),
        "http://a.com": ("a.com", "", None, "allow"),
        "no scheme/com/": ("", "", None, "allow"),
        "http://É.com?u=http://b.net/fr/": ("É.com", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(urls)], "page_id bigint, url string, html string, host string")
    rows = url_trust.judge_urls(pages).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [*urls.values()]
    assert url_trust.judge_urls(pages.limit(0)).count() == 0


def test_distrust_reaches_hosts_that_link_to_blocked_ones(spark):
    link = '<p><a class="x" href="{}">there</a>'
    pages = [
        (1, "http://bad.net/es/", None),
        (2, "http://near.org/", link.format("http://bad.net/es/")),
        (3, "http://good.com/", link.format("//friend.org/a") + link.format("/local")),
        (4, "http://friend.org/", link.format("http://bad.net/es/") + link.format("http://good.com/")),
        (5, "http://far.org/", ""),
    ]
    rows = url_trust.judge_urls(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.verdict for r in rows} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}


def test_blocked_pages_condemn_their_host_only_with_links(spark):
    link = '<a href="http://bad.net/">there</a>'
    pages = [(1, "http://bad.net/es/", ""), (2, "http://lone.net/es/", ""), (3, "http://lone.net/de/", "")]
    pages += [(4, "http://linked.net/fr/", ""), *((i, f"http://linked.net/de/{i}", link) for i in range(5, 8))]
    for html, blocked in (("html", {1, 2, 4, 5, 6, 7}), ("''", {1, 2, 4})):
        frame = spark.createDataFrame(pages, "page_id bigint, url string, html string").withColumn("html", F.expr(html))
        assert {r.page_id for r in url_trust.judge_urls(frame).collect() if r.verdict == "block"} == blocked


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    pages = [(0, "http://bad.net/es/", ""), (1, "http://h1.org/", '<a href="http://bad.net/">on</a>')]
    pages += [(i, f"http://h{i}.org/", f'<a href="http://h{i - 1}.org/">on</a>') for i in range(2, 15)]
    rows = url_trust.judge_urls(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert {r.verdict for r in rows} == {"block"}


def test_final_ranks_solve_the_equation(spark):
    edges = [("a", "b"), ("b", "a"), ("b", "c"), ("c", "a"), ("d", "a")]
    matrix = np.zeros((4, 4))
    for a, b in edges:
        matrix["abcd".index(b), "abcd".index(a)] = 1
    rank = np.linalg.solve(np.eye(4) - 0.85 * matrix / matrix.sum(axis=0), [0.15, 0, 0, 0])
    frame = spark.createDataFrame([("t", *e, 1) for e in edges], "kind string, source string, target string, links int")
    found = url_trust.spread(spark.createDataFrame([("t", "a")], "kind string, host string"), frame)
    assert {r.host: r["rank"] for r in found.collect()} == pytest.approx(dict(zip("abc", rank)), rel=1e-4)


def test_ranks_match_a_matrix_power(spark):
    draw = random.Random(2)
    edges = {(draw.randrange(12), draw.randrange(12)): draw.randint(1, 4) for _ in range(40)}
    matrix = np.zeros((12, 12))
    for (a, b), n in edges.items():
        matrix[b, a] = n
    matrix /= np.maximum(matrix.sum(axis=0), 1)
    seed = np.zeros(12)
    seed[[0, 5]] = 0.5
    rank = seed
    for _ in range(7):
        rank = 0.15 * seed + 0.85 * matrix @ rank
    frame = spark.createDataFrame([("t", str(a), str(b), n) for (a, b), n in edges.items()], "kind string, source string, target string, links int")
    found = url_trust.spread(spark.createDataFrame([("t", "0"), ("t", "5")], "kind string, host string"), frame, rounds=7)
    assert {int(r.host): pytest.approx(r["rank"]) for r in found.collect()} == {i: r for i, r in enumerate(rank) if r}


def edited(texts):
    keys = sorted(texts)
    for i, key in enumerate(keys):
        text, other = texts[key] or "", texts[keys[(i + 1) % len(keys)]] or ""
        half = len(text) // 2
        yield key, len(text), hashlib.sha256((text[: len(text) - half] + other[:half]).encode()).hexdigest()


def test_edited_copies_of_all_documents(spark, root):
    texts = {r.doc_id: r.text for r in read_table(spark, root, "documents").select("doc_id", "text").collect()}
    rows = sorted(order_fingerprints.document_fingerprints(spark, root).collect())
    assert [(r.doc_id, r.n_chars, r.edited_sha256) for r in rows] == [*edited(texts)]
    by_text = {}
    assert all(by_text.setdefault(texts[r.doc_id], r.fingerprint) == r.fingerprint for r in rows)
    after = {r.doc_id: rows[(i + 1) % len(rows)].fingerprint for i, r in enumerate(rows)}
    for r in rows:
        for near, other in ((r.near_edited, r.edited_fingerprint), (r.near_next, after[r.doc_id])):
            a, b = (re.findall(".{8}", x) for x in (r.fingerprint, other))
            used = [x == y for x, y in zip(a, b) if {x, y} != {order_fingerprints.EMPTY}]
            assert near == pytest.approx(np.mean(used) if r.fingerprint != other else 1.0)
    long = [r for r in rows if r.n_chars > 1000]
    assert np.mean([r.near_edited > r.near_next for r in long]) > 0.9


def test_order_of_passages_changes_the_fingerprint(spark):
    words = [f"w{i}" for i in range(600)]
    texts = {"same": words, "moved": words[300:] + words[:300], "edited": [*words[:590], *"abcdefghij"]}
    docs = spark.createDataFrame([(k, " ".join(v)) for k, v in texts.items()] + [("empty", ""), ("null", None)], "doc string, text string")
    prints = order_fingerprints.order_minhash(docs, ["doc"])
    assert prints.count() == 3
    same = prints.where("doc = 'same'").select(F.col("fingerprint").alias("same"))
    near = {r[0]: r[1] for r in prints.crossJoin(same).select("doc", order_fingerprints.likeness(F.col("fingerprint"), F.col("same"))).collect()}
    assert near["same"] == 1 and near["edited"] > 0.85 > near["moved"] + 0.2


def plain_fingerprint(text, tuples=64):
    """Order MinHash with one permutation, in plain Python."""
    chain = lambda *parts: functools.reduce(lambda seed, part: xxhash.xxh64_intdigest(part, seed), parts, 42)
    whole = lambda n: n.to_bytes(8, "little")
    words, seen, least = text.split(), Counter(), {}
    for place in range(len(words)):
        kmer = chain(*(w.encode() for w in words[place : place + 2]))
        seen[kmer] += 1
        value = chain(whole(kmer), seen[kmer].to_bytes(4, "little"))
        signed = value - (value >> 63 << 64)
        slot = signed % (2 * tuples)
        least[slot] = min(least.get(slot, (signed, place)), (signed, place))
    filled = sorted(least)
    after = lambda slot: next((s for s in filled if s >= slot), filled[0])
    codes = []
    for t in range(tuples):
        a, b = after(t), after(t + tuples)
        pair = sorted((least[s] for s in (a, after(a + 1) if a == b else b)), key=lambda x: x[1])
        codes.append(f"{chain(*(whole(value % 2**64) for value, _ in pair)) % 2**32:08x}")
    return "".join(codes)


def test_short_fingerprints_keep_order(spark):
    draw, rows = random.Random(3), []
    for size in (1, 2, 3, 20, 40, 80, 120, 400):
        for i in range(25):
            words = [f"w{draw.randint(0, 5_000)}" for _ in range(size)]
            rows.append((size, i, " ".join(words), " ".join(words[size // 2 :] + words[: size // 2])))
    texts = spark.createDataFrame(rows, "size int, i int, text string, swapped string")
    own = order_fingerprints.order_minhash(texts.select("size", "i", "text"), ["size", "i"])
    prints = {(r.size, r.i): r.fingerprint for r in own.collect()}
    assert prints == {(size, i): plain_fingerprint(text) for size, i, text, _ in rows}
    other = order_fingerprints.order_minhash(texts.select("size", "i", F.col("swapped").alias("text")), ["size", "i"])
    near = order_fingerprints.likeness(F.col("fingerprint"), F.col("other"))
    means = own.join(other.withColumnRenamed("fingerprint", "other"), ["size", "i"]).groupBy("size").agg(F.avg(near)).collect()
    assert all(mean < 0.6 for size, mean in means if size >= 20), means


@pytest.mark.parametrize("texts", [{}, {4: None}, {4: "one", 9: None, 11: "", 12: "𝒳yz two three", 13: "one"}])
def test_fingerprints_of_odd_documents(spark, texts):
    docs = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id bigint, text string, range string")
    rows = sorted(order_fingerprints.edit_report(docs).collect())
    assert [(r.doc_id, r.n_chars, r.edited_sha256) for r in rows] == [*edited(texts)]


def naive_phrases(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [(i, label) for label, p in license_scan.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


def test_phrases_in_all_documents(spark, root):
    texts = {r.doc_id: r.text for r in read_table(spark, root, "documents").select("doc_id", "text").collect()}
    rows = license_scan.document_licences(spark, root).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows} == {k: naive_phrases(t) for k, t in texts.items()}
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in rows)


def test_edited_and_odd_licences(spark):
    texts = {
        1: "Redistribution and use in source and binary forms, with or without small modification, are permitted provided that the following conditions are met:",
        2: "cc by CC-BY. All rights  reserved; all rights reserved", 3: None, 4: "", 5: "source and binary forms", 6: "the GNU General Public License " * 400, 7: "cc", 8: "Écc by",
    }
    docs = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id bigint, text string, label string")
    rows = {r.doc_id: r for r in license_scan.scan_licences(docs).collect()}
    assert {k: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for k, r in rows.items()} == {k: naive_phrases(t) for k, t in texts.items()}
    assert rows[1].labels == "bsd" and 0.75 <= rows[1].score <= 1 and rows[5].labels == "" and rows[5].score == 0
    assert license_scan.scan_licences(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        license_scan.scan_licences(docs, {"mit": "MIT"})


def plain_licences(text, least=0.6, slack=3):
    """Labels of the templates in a text: votes by diagonal, bands of near diagonals, then names and shares."""
    words, labels = license_scan.words_of(text), set()
    for template in license_scan.TEMPLATES:
        own, name, votes = license_scan.words_of(template.text), license_scan.words_of(template.name), {}
        size = 3 if len(own) >= 25 else 2
        for i in range(len(words) - size + 1):
            for at in range(len(own) - size + 1):
                if words[i : i + size] == own[at : at + size]:
                    votes.setdefault(i - at, set()).update(range(at, at + size))
        bands = []
        for diagonal in sorted(votes):
            if not bands or diagonal - bands[-1][0] > slack:
                bands.append([diagonal, set()])
            bands[-1] = [diagonal, bands[-1][1] | votes[diagonal]]
        start = next(i for i in range(len(own)) if own[i : i + len(name)] == name)
        if any({*range(start, start + len(name))} <= covered and len(covered) >= least * len(own) for _, covered in bands):
            labels.add(template.label)
    return labels


def test_licences_need_their_name_and_version(spark):
    expected = {
        "This work is licensed under the GNU General Public License, version 2": "gpl,gpl-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
        "Licensed under Apache License, Version 2.0": "apache-2.0",
        "Licensed under the Apache License, Version 1.1": "",
        "Released under MIT License": "mit",
        "Released under the old license": "",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.": "gpl,gpl-2.0",
        "Redistribution and use in source and binary": "",
    }
    draw = random.Random(5)
    pool = [w for t in license_scan.TEMPLATES for w in [license_scan.words_of(t.text)]]
    for _ in range(150):
        # made up for the test: licence texts with words lost, changed and put in
        words = [w for w in draw.choice(pool) + draw.choice(pool) if draw.random() > 0.07]
        text = " ".join(draw.choice([w] * 12 + ["2", "3", f"{w} word"]) for w in words)
        labels = plain_licences(text) | {label for label, phrase in license_scan.PHRASES.items() if f" {phrase} " in f" {text} "}
        expected[text] = ",".join(sorted(labels))
    rows = [(None if i % 5 == 0 else i % 40, text) for i, text in enumerate(expected)]
    docs = spark.createDataFrame(rows + rows[:60], "doc_id int, text string")
    found = license_scan.scan_licences(docs).groupBy("doc_id", "n_words", "labels").count().collect()
    wanted = Counter((i, len(license_scan.words_of(text)), expected[text]) for i, text in rows + rows[:60])
    assert {(r.doc_id, r.n_words, r.labels): r["count"] for r in found} == wanted


def naive_neighbours(vectors, queries, count):
    for q in queries:
        near = sorted((-float((vectors[q] * v).sum()), k) for k, v in vectors.items() if k != q)
        yield from ((q, i, k) for i, (_, k) in enumerate(near[:count], 1))


def test_exact_neighbours_of_embeddings(spark, root):
    vectors = {r.vec_id: np.array(r.embedding, float) for r in read_table(spark, root, "embeddings").collect()}
    found = {(r.query_id, r["rank"], r.vec_id) for r in neighbours.embedding_neighbours(spark, root).collect()}
    assert found == {*naive_neighbours(vectors, [k for k in vectors if k % 20 == 0], 20)}


def test_neighbours_with_ties_shards_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 90)
    monkeypatch.setattr(neighbours, "LEAF", 8)
    draw = np.random.default_rng(4)
    vectors = {i: draw.normal(size=5).round(1) * (1 + i % 3) for i in range(300)} | {i: np.ones(5) for i in range(300, 360)}
    odd = [(900, None), (901, [0.0] * 5), (902, [1.0, None, 1.0, 1.0, 1.0]), (903, [float("nan")] * 5), (904, [float("inf")] * 5), (None, [1.0] * 5)]
    frame = spark.createDataFrame([(k, v.tolist(), "x") for k, v in vectors.items()] + [(*o, "x") for o in odd], "vec_id bigint, embedding array<double>, score string")
    queries = frame.where("vec_id % 10 = 0")
    exact = {(r.query_id, r["rank"], r.vec_id) for r in neighbours.nearest_neighbours(frame, queries, 7).collect()}
    assert exact == {*naive_neighbours(vectors, [k for k in vectors if k % 10 == 0], 7)}
    relaxed = {(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(frame, queries, 7, relax=1.2).collect()}
    assert len(relaxed & {(q, v) for q, _, v in exact}) >= 0.9 * len(exact)
    assert neighbours.nearest_neighbours(frame.limit(0), queries, 7).count() == 0
    assert neighbours.nearest_neighbours(frame.where("vec_id < 2"), queries, 7).where("query_id = 0").count() == 1
