"""Near-duplicate groups by SimHash fingerprints.

Fingerprints that differ in few bits are found by a generalised pigeonhole
search.  The 64 bits are dealt into parts that keep correlated bits together,
and each part gets a threshold of its own.  If the thresholds of m parts add up
to ``max_distance - m + 1``, two fingerprints within ``max_distance`` must stay
within the threshold of at least one part.  Dynamic programming picks the
thresholds with the fewest candidates, as estimated from the fingerprints
themselves.  Candidates are verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice

import numpy as np
import xxhash
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lakeshape.llm.batches import map_rows
from lakeshape.operators.components import connected_components
from lakeshape.session import materialize
from lakeshape.sources.tables import read_table

BITS = 64
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16
#: Candidate groups up to this size are compared by shifting, larger ones by search.
SHIFTED_GROUP = 32
#: Candidate groups above this size are split once more by their other bits.
SPLIT_GROUP = 4_096
#: What is still larger than this is compared in blocks of about this many rows.
BLOCK_ROWS = 50_000
#: Cost of comparing two fingerprints, as a share of that of shuffling one.
COMPARISON_COST = 0.001


def text_fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words split at ASCII white space.  A text with
    fewer words than a shingle counts as one shingle; a null text or one
    without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    digest = partial(xxhash.xxh64_intdigest, seed=HASH_SEED)
    votes, total = np.zeros(BITS, np.int64), len(words) - size + 1
    while (hashes := np.fromiter(map(digest, islice(shingles, SHINGLES_AT_ONCE)), "<u8")).size:
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, fingerprint`` of every row of ``docs``; see :func:`text_fingerprint`."""

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((key, text_fingerprint(text, shingle)) for key, text in rows)

    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), StructField("fingerprint", LongType())])
    return map_rows(docs.select(id_col, text_col), work, schema)


def correlated_parts(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into ``parts`` equal groups, each grown from the bits most correlated with it."""
    left, groups = set(range(len(correlation))), []
    for k in range(parts, 0, -1):
        size = len(left) // k
        group = [max(left, key=lambda b: (correlation[b, list(left)].sum(), -b))]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (correlation[b, group].sum(), -b)))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allocate_thresholds(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds (-1: part not probed) that add up to ``total`` at the least cost.

    ``costs[i][t + 1]`` is the cost of probing part i with threshold t.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for options in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, more in enumerate(options, start=-1):
                now = (cost + more, [*chosen, t])
                if spent + t not in reached or now < reached[spent + t]:
                    reached[spent + t] = now
        best = reached
    return best[total]


def _mask(bits: list[int]) -> int:
    """The bits as a signed 64-bit mask."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def plan_search(prints: DataFrame, max_distance: int) -> list[tuple[list[int], int]]:
    """Parts (bit lists) and their thresholds for the fingerprints in ``prints``.

    Bit statistics and collision counts cover all fingerprints.  Returns
    nothing if there are fewer than two.
    """
    bits = F.expr(f"transform(sequence(0, {BITS - 1}), i -> cast(shiftright(fingerprint, i) & 1 as double))")
    first = prints.agg(F.count("*"), *(F.avg(F.shiftrightunsigned("fingerprint", b).bitwiseAND(F.lit(1))) for b in range(BITS))).first()
    if first[0] < 2:
        return []
    count, ones = first[0], np.array(first[1:], float)
    correlation = Correlation.corr(prints.select(array_to_vector(bits).alias("bits")), "bits").first()[0].toArray()
    correlation = np.abs(np.nan_to_num(correlation))
    plans = [correlated_parts(correlation, m) for m in range(2, max_distance + 2)] if max_distance else [[[*range(BITS)]]]
    keys = F.array(*(F.struct(F.lit(f"{i} {j}").alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_mask(part))).alias("key")) for i, parts in enumerate(plans) for j, part in enumerate(parts)))
    # a row meets half of its group, or about as many rows as a group has before it is split
    compared = F.col("count") * F.least((F.col("count") - 1) / 2, F.lit(float(SPLIT_GROUP)))
    shared = prints.select(F.inline(keys)).groupBy("part", "key").count().groupBy("part").agg(F.sum(compared))
    pairs = dict(tuple(row) for row in shared.collect())
    differ = 2 * ones * (1 - ones)
    options = []
    for i, parts in enumerate(plans):
        costs = []
        for j, part in enumerate(parts):
            # chance of t differing bits within the part, against none, if bits were independent
            odds = np.array([1.0])
            for b in part:
                odds = np.convolve(odds, [1.0, differ[b] / (1 - differ[b])])
            probes = np.cumsum([1.0, *(_choose(len(part), t) for t in range(1, max_distance + 1))])
            found = np.cumsum(odds[: max_distance + 1]) * pairs[f"{i} {j}"]
            costs.append([0.0, *(count * probes[: len(found)] + COMPARISON_COST * found)])
        cost, thresholds = allocate_thresholds(costs, max_distance - len(parts) + 1)
        options.append((cost, i, thresholds))
    _, i, thresholds = min(options)
    return [(part, t) for part, t in zip(plans[i], thresholds) if t >= 0]


def _choose(n: int, k: int) -> float:
    return float(np.prod([(n - i) / (i + 1) for i in range(k)]))


def near_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``a, b`` that join all fingerprints within ``max_distance`` bits.

    ``prints`` holds distinct values in ``fingerprint``.  Within a candidate
    group only links that join something new are returned, so their number
    stays below the number of candidates; the components are those of all
    pairs within the distance.
    """
    plan = plan_search(prints, max_distance)
    if not plan:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    entries = []
    for j, (part, threshold) in enumerate(plan):
        key = F.col("fingerprint").bitwiseAND(F.lit(_mask(part)))
        flips = [0, *(_mask(list(c)) for t in range(1, threshold + 1) for c in combinations(part, t))]
        entries += [F.struct(F.lit(j).alias("part"), key.bitwiseXOR(F.lit(f)).alias("key"), F.lit(f == 0).alias("indexed")) for f in flips]
    rows = prints.select("fingerprint", F.inline(F.array(*entries)))
    rows = _split_large(rows, [part for part, _ in plan], max_distance)
    group = ["part", "key", "slice", "value", "cell"]
    return rows.repartition(*group).sortWithinPartitions(*group).mapInPandas(partial(_compare, max_distance=max_distance), "a bigint, b bigint")


def _split_large(rows: DataFrame, parts: list[list[int]], max_distance: int) -> DataFrame:
    """Give the rows of large candidate groups smaller groups, in which each near pair still meets.

    The bits outside the part are cut into one slice more than bits may differ,
    so a near pair agrees on a whole slice.  Groups of equal slices that are
    still large are cut into blocks, and each pair of blocks becomes a cell.
    """
    large = materialize(rows.groupBy("part", "key").count().where(F.col("count") > SPLIT_GROUP).select("part", "key"))
    whole = {"slice": F.lit(-1), "value": F.lit(0).cast("bigint"), "cell": F.lit(0).cast("bigint")}
    if large.isEmpty():
        return rows.withColumns(whole)
    masks = []
    for part in parts:
        others = [b for b in range(BITS) if b not in part]
        masks.append(F.array(*(F.lit(_mask(others[i :: max_distance + 1])) for i in range(max_distance + 1))))
    slices = F.posexplode(F.transform(F.array(*masks)[F.col("part")], lambda mask: F.col("fingerprint").bitwiseAND(mask)))
    split = rows.join(large, ["part", "key"], "left_semi").select("*", slices.alias("slice", "value"))
    group = ["part", "key", "slice", "value"]
    huge = split.groupBy(*group).count().where(F.col("count") > BLOCK_ROWS)
    huge = huge.select(*group, F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), "blocks")
    cells = F.when(F.col("blocks").isNull(), F.array(whole["cell"])).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.least(own, i) * F.col("blocks") + F.greatest(own, i))
    )
    split = split.join(huge, group, "left").select("fingerprint", *group, "indexed", F.explode(cells).alias("cell"))
    return rows.join(large, ["part", "key"], "left_anti").withColumns(whole).unionByName(split)


def _compare(frames, max_distance: int):
    """Links within each run of rows that share all columns of their group."""
    import pandas as pd

    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        keys = frame[["part", "key", "slice", "value", "cell"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        rest = frame.iloc[starts[-1] :]
        yield from _links_of(frame.iloc[: starts[-1]], starts[:-1], max_distance)
    if rest is not None:
        yield from _links_of(rest, np.array([0]), max_distance)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits; the count of a signed number would be that of its magnitude."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _compare(frames, max_distance: int):
    """Links within each run of rows that share part, key and cell."""
    import pandas as pd

    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        keys = frame[["part", "key", "cell"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        rest = frame.iloc[starts[-1] :]
        yield from _links_of(frame.iloc[: starts[-1]], starts[:-1], max_distance)
    if rest is not None:
        yield from _links_of(rest, np.array([0]), max_distance)


def _links_of(frame, starts: np.ndarray, max_distance: int):
    import pandas as pd

    if not len(frame):
        return
    prints, indexed = frame["fingerprint"].to_numpy(), frame["indexed"].to_numpy(bool)
    sizes = np.diff(np.r_[starts, len(prints)])
    group = np.repeat(np.arange(len(starts)), sizes)
    small = np.flatnonzero(np.repeat(sizes <= SHIFTED_GROUP, sizes))
    for shift in range(1, SHIFTED_GROUP):
        small = small[small + shift < len(prints)]
        small = small[group[small] == group[small + shift]]
        if not small.size:
            break
        other = small + shift
        near = (_distance(prints[small], prints[other]) <= max_distance) & (indexed[small] | indexed[other])
        if near.any():
            yield pd.DataFrame({"a": prints[small[near]], "b": prints[other[near]]})
    for start, size in zip(starts[sizes > SHIFTED_GROUP], sizes[sizes > SHIFTED_GROUP]):
        yield from _search(prints[start : start + size], indexed[start : start + size], max_distance)


def _search(prints: np.ndarray, indexed: np.ndarray, max_distance: int):
    """Walk from fingerprint to fingerprint; each one found leaves the rest, so links form a forest."""
    import pandas as pd

    left, a, b = np.arange(len(prints)), [], []
    while left.size:
        stack, left = [left[0]], left[1:]
        while stack and left.size:
            at = stack.pop()
            near = (_distance(prints[left], prints[at]) <= max_distance) & (indexed[left] | indexed[at])
            found = left[near]
            if found.size:
                left = left[~near]
                a.append(np.full(found.size, prints[at]))
                b.append(prints[found])
                stack.extend(found)
    if a:
        yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})


def _members(prints: DataFrame, max_distance: int) -> DataFrame:
    """``fingerprint, first_id, root``: each distinct fingerprint, its smallest doc_id and its group."""
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_links(distinct.select("fingerprint"), max_distance))
    members = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return members.withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    Documents are linked if their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest doc_id reachable
    over links, itself included.  Null and empty texts share fingerprint 0 and
    are linked like others.  Rows with a null doc_id take part; a group of
    only such rows has a null id.  Other columns of ``docs`` are ignored.
    """
    prints = materialize(fingerprints(docs, shingle))
    members = _members(prints, max_distance)
    heads = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = members.join(heads, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """Exactly one row of ``docs`` for each near-duplicate group, all columns unchanged.

    It is one with the group's smallest doc_id; only groups without any doc_id
    keep a row with a null one.  Of several such rows the smallest is kept.
    """
    prints = materialize(fingerprints(docs, shingle))
    head = F.min(F.struct(F.col("first_id").isNull().alias("no_id"), F.col("first_id").alias("doc_id"), "fingerprint"))
    heads = materialize(_members(prints, max_distance).groupBy("root").agg(head.alias("head")).select("head.doc_id", "head.fingerprint"))
    repeated = materialize(prints.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    # a doc_id of its own is enough to find the row; the others need their fingerprints
    single = heads.where("doc_id is not null").join(repeated, "doc_id", "left_anti")
    kept = docs.join(single, "doc_id", "left_semi").select(docs.columns)
    shared = materialize(heads.join(repeated, "doc_id", "left_semi").unionByName(heads.where("doc_id is null")))
    if shared.isEmpty():
        return kept
    rows = docs.join(repeated, "doc_id", "left_semi").select(docs.columns).unionByName(docs.where("doc_id is null"))
    schema = StructType([docs.schema["doc_id"], StructField("fingerprint", LongType()), StructField("row", docs.schema)])

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((key, text_fingerprint(text, shingle), row) for key, text, row in rows)

    rows = map_rows(rows.select("doc_id", "text", F.struct(*docs.columns).alias("row")), work, schema)
    rows = rows.groupBy("doc_id", "fingerprint").agg(F.min("row").alias("row")).alias("rows")
    same = F.col("rows.doc_id").eqNullSafe(F.col("shared.doc_id")) & (F.col("rows.fingerprint") == F.col("shared.fingerprint"))
    return kept.unionByName(rows.join(shared.alias("shared"), same, "left_semi").select("row.*"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints as 16 hex digits."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
