"""Near-duplicate groups and repeated passages against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from lakeshape.llm import repeated_passages, simhash_groups
from lakeshape.operators.components import connected_components
from lakeshape.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def naive_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] if len(words) > 2 else [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, distance):
    """``prints``: id and fingerprint."""
    ids, values = [i for i, _ in prints], np.array([v for _, v in prints], np.uint64)
    label = list(range(len(ids)))

    def find(i):
        while label[i] != i:
            label[i] = label[label[i]]
            i = label[i]
        return i

    for i in range(len(ids)):
        for j in np.flatnonzero(np.bitwise_count(values[i + 1 :] ^ values[i]) <= distance):
            label[find(i + 1 + int(j))] = find(i)
    least = {}
    for i, key in enumerate(ids):
        least[find(i)] = min(key, least.get(find(i), key))
    return {key: least[find(i)] for i, key in enumerate(ids)}


def odd_documents(spark):
    rows = [(1, "One two three four", "x"), (2, "one TWO three  four", "y"), (3, None, None), (4, "", "z"), (5, " \n\t ", "x"),
            (6, "Ünïcode É", "x"), (7, "ünïcode É", "x"), (8, "a", None), (9, "word " * 30_000, "x"), (9, "word " * 30_000, "x")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")


def test_groups_match_brute_force_on_all_documents(spark, root):
    texts = {r.doc_id: r.text for r in read_table(spark, root, "documents").select("doc_id", "text").collect()}
    rows = simhash_groups.document_groups(spark, root).collect()
    some = random.Random(1).sample(rows, 60)
    assert all(int(r.fingerprint, 16) == naive_fingerprint(texts[r.doc_id]) for r in some)
    expected = smallest_reachable([(r.doc_id, int(r.fingerprint, 16)) for r in rows], 3)
    assert {r.doc_id: r.component_id for r in rows} == expected and len(rows) == len(texts)


def test_groups_of_odd_documents(spark):
    rows = simhash_groups.near_duplicate_groups(odd_documents(spark)).collect()
    groups = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == 10 and groups[2] == 1 and groups[4] == groups[5] == 3 and groups[7] == groups[6] or groups[7] == 7
    assert simhash_groups.near_duplicate_groups(odd_documents(spark).limit(0)).count() == 0
    assert simhash_groups.near_duplicate_groups(odd_documents(spark).limit(1)).count() == 1


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_links_join_all_pairs_within_the_distance(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash_groups, "SPLIT_GROUP", 60)
    monkeypatch.setattr(simhash_groups, "BLOCK_ROWS", 100)
    draw = random.Random(distance)
    centres = [draw.getrandbits(64) & ~0xFFFFFF for _ in range(20)]
    values = {draw.choice(centres) ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 7))) for _ in range(900)}
    values = sorted(values | {centres[0] ^ (1 << a) ^ (1 << b) for a in range(30) for b in range(a)})
    frame = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)),) for v in values], "fingerprint bigint")
    links = simhash_groups.near_links(frame, distance)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    expected = smallest_reachable([(int(np.uint64(v).astype(np.int64)), v) for v in values], distance)
    assert {v: roots.get(v, v) for v in expected} == expected


@pytest.mark.parametrize("copies", [0, 14_000])
def test_near_copies_do_not_widen_the_search(spark, copies):
    draw = random.Random(2)
    centre = draw.getrandbits(64)
    near = [centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 6))) for _ in range(copies)]
    values = {draw.getrandbits(64) for _ in range(20_000)}.union(near)
    frame = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)),) for v in values], "fingerprint bigint")
    assert [threshold for _, threshold in simhash_groups.plan_search(frame, 3)] == [0, 0, 0, 0]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100), (7, 3), (200, 201)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == dict.fromkeys(range(61), 0) | {200: 200, 201: 200}


def naive_removals(texts, window):
    first = {}
    words = {key: WORD.findall(text or "") for key, text in texts.items()}
    for key in sorted(words):
        for i in range(len(words[key]) - window + 1):
            first.setdefault(tuple(words[key][i : i + window]), key)
    kept = {}
    for key, own in words.items():
        gone = set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i : i + window])] < key:
                gone.update(range(i, i + window))
        kept[key] = [w for i, w in enumerate(own) if i not in gone]
    return {k: (len(words[k]), len(words[k]) - len(v), hashlib.sha256(" ".join(v).encode()).hexdigest()) for k, v in kept.items()}


def test_removed_words_match_brute_force_on_all_documents(spark, root):
    texts = {r.doc_id: r.text for r in read_table(spark, root, "documents").select("doc_id", "text").collect()}
    rows = repeated_passages.document_repeats(spark, root).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == naive_removals(texts, 50)


@pytest.mark.parametrize("window, batch", [(4, 50), (5, 1_000_000), (9, 300)])
def test_removed_words_of_repetitive_texts(spark, monkeypatch, window, batch):
    monkeypatch.setattr(repeated_passages, "BATCH_WINDOWS", batch)
    draw = random.Random(window)
    texts = {i: " ".join(draw.choice("abc") for _ in range(draw.randint(0, 40))) for i in range(60)} | {61: None, 62: "a " * 500, 63: "a\n" * 700}
    docs = spark.createDataFrame([(k, v, "extra") for k, v in texts.items()], "doc_id bigint, text string, spans string")
    rows = repeated_passages.removal_report(docs, window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == naive_removals(texts, window)
    assert repeated_passages.removal_report(docs.limit(0), window).count() == 0


def test_untouched_texts_keep_their_white_space(spark):
    docs = spark.createDataFrame([(1, "a  b\nc"), (2, "x y z w v"), (3, "q x y z w  p"), (None, "x y z w v")], "doc_id bigint, text string")
    rows = {r.doc_id: r.text for r in repeated_passages.without_repeats(docs, 4).collect()}
    assert rows == {1: "a  b\nc", 2: "x y z w v", 3: "q p", None: "x y z w v"}
