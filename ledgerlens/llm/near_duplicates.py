"""Group near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most a few of their 64 bits are linked, and
linked documents form groups. Candidates come from a generalised pigeonhole
search: the bits are split into partitions, bits that tend to agree together,
and each partition gets its own limit of differing bits. If the limits add up
to ``distance - partitions + 1``, two fingerprints within ``distance`` must meet
the limit in at least one partition, whatever the split is. Dynamic programming
picks the limits, and so how much each partition costs, from a bounded sample;
the sample changes the speed of the search, never its result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import LOWER_TABLE, checkpointed, drop_documents, read_table

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Distinct fingerprints looked at to plan the search.
PLAN_SAMPLE = 3000
# The search is planned for at least this many, so small inputs run as large ones do.
PLANNED_FINGERPRINTS = 10_000_000


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: bit b is set if most shingle hashes have it set.

    A-Z are lower-cased and words are runs without ASCII white space. A text
    of fewer than ``size`` words is one shingle; one without words gives 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().translate(LOWER_TABLE).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= size:
        return xxh64_intdigest(joined, HASH_SEED)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(stops[:-size] + 1).tolist()]
    hashes = np.fromiter(
        (xxh64_intdigest(joined[a:b], HASH_SEED)
         for a, b in zip(starts, stops[size - 1:].tolist(), strict=True)), np.uint64, len(starts))
    ones = np.zeros(BITS, np.int64)
    for block in range(0, len(hashes), 1 << 16):
        part = hashes[block:block + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) for every document; ``fp`` holds the 64 bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(text.as_py(), size) for text in batch["text"]),
                                np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found.view(np.int64))], names=["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fp long")


def correlated_partitions(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` groups of nearly equal size, correlated bits together."""
    bits = (sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    centred = bits.astype(float) - bits.mean(axis=0)
    scale = np.sqrt((centred ** 2).sum(axis=0))
    alike = np.abs(centred.T @ centred) / np.maximum(np.outer(scale, scale), 1e-9)
    left, groups = set(range(BITS)), []
    for size in [BITS // parts + (i < BITS % parts) for i in range(parts)]:
        group = [min(left)]
        left.remove(group[0])
        while len(group) < size:
            best = max(sorted(left), key=lambda b: alike[b, group].sum())
            group.append(best)
            left.remove(best)
        groups.append(sorted(group))
    return groups


def allocate(costs: list[list[float]], budget: int) -> tuple[float, list[int]]:
    """Cheapest limits, -1 (unused) and up per partition, whose (limit + 1) sum to ``budget``.

    ``costs[i][t]`` is the cost of limit t in partition i.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, limits) in best.items():
            for limit in range(-1, min(len(part), budget - used)):
                total = cost + (part[limit] if limit >= 0 else 0.0)
                at = used + limit + 1
                if at not in step or total < step[at][0]:
                    step[at] = (total, [*limits, limit])
        best = step
    return best[budget]


def plan_search(sample: np.ndarray, n: int, distance: int) -> list[tuple[int, list[int]]]:
    """(mask, flips) of each used partition: its bits and the changes to probe.

    The cost of a limit is the rows that probe plus the candidate pairs that
    the sample predicts for ``n`` fingerprints.
    """
    chosen: tuple[float, list] = (float("inf"), [])
    first, second = sample[::2][:1000], sample[1::2][:1000]
    for parts in range(1, distance + 2):
        groups, costs = correlated_partitions(sample, parts), []
        for group in groups:
            mask = np.uint64(sum(1 << b for b in group))
            apart = np.bitwise_count((first[:, None] ^ second[None, :]) & mask)
            pairs = max(1, apart.size)
            costs.append([])
            for limit in range(distance + 1):
                probes = sum(len(list(combinations(group, k))) for k in range(limit + 1)) \
                    if limit < 3 else float("inf")
                near = max((apart <= limit).sum() / pairs, probes * 2.0 ** -len(group))
                costs[-1].append(n * probes + 0.2 * n * n * near)
        cost, limits = allocate(costs, distance + 1)
        if cost < chosen[0]:
            chosen = (cost, list(zip(groups, limits, strict=True)))
    plan = []
    for group, limit in chosen[1]:
        if limit >= 0:
            flips = [sum(1 << b for b in bits) for k in range(limit + 1)
                     for bits in combinations(group, k)]
            plan.append((sum(1 << b for b in group), flips))
    return sorted(plan, key=lambda part: -len(part[1]))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b) of ids whose different fingerprints are at most ``distance`` bits apart.

    ``prints`` has one row per fingerprint: ``fp`` and ``id``. Each row waits
    under its own bits of every partition and looks under all values within the
    partition's limit. The distance is checked inside the join, so pairs that
    are too far apart never become rows. A pair can appear more than once.
    """
    n = prints.count()
    if n < 2:
        return prints.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    share = min(1.0, 2.0 * PLAN_SAMPLE / n)
    picked = prints.where(F.abs(F.xxhash64("fp") % 1_000_000) <= share * 1_000_000) \
                   .select("fp").limit(PLAN_SAMPLE).collect()
    sample = np.array([row["fp"] for row in picked] or [0, 1], np.int64).view(np.uint64)
    plan = plan_search(sample, max(n, PLANNED_FINGERPRINTS), distance)

    def keys(part: int, mask: int, flips: list[int]) -> F.Column:
        return F.transform(F.array(*[F.lit(_signed(f)) for f in flips]), lambda f: F.struct(
            F.lit(part).alias("part"),
            F.col("fp").bitwiseXOR(f).bitwiseAND(F.lit(_signed(mask))).alias("bits")))

    own = F.concat(*[keys(part, mask, [0]) for part, (mask, _) in enumerate(plan)])
    around = F.concat(*[keys(part, mask, flips) for part, (mask, flips) in enumerate(plan)])
    waiting = prints.select(F.col("fp").alias("fp_a"), F.col("id").alias("a"),
                            F.explode(own).alias("k")).select("fp_a", "a", "k.*")
    looking = prints.select(F.col("fp").alias("fp_b"), F.col("id").alias("b"),
                            F.explode(around).alias("k")).select("fp_b", "b", "k.*")
    near = F.bit_count(F.col("fp_a").bitwiseXOR(F.col("fp_b"))) <= distance
    return waiting.join(looking, (waiting["part"] == looking["part"]) & (waiting["bits"] == looking["bits"])
                        & (F.col("a") < F.col("b")) & near).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id it is connected to.

    Alternates two steps until nothing changes: every id passes its smallest
    neighbour to its larger ones, then to its smaller ones. Both only take
    minimums per id and join them back, so no neighbourhood is gathered.
    """
    edges = checkpointed(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = state(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            F.col("a").alias("u"), F.least("a", "m").alias("m"))
        large = both.join(least, F.col("a") == F.col("u")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = checkpointed(large.where("a != b").distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "u")
        small = large.join(lowest, F.col("a") == F.col("u"))
        edges = checkpointed(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                             .union(lowest.select("u", "m")).where("a != b").distinct())
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "id") \
        .union(edges.select("b", "b").distinct())


def group_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS,
                          distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    ``component_id`` is the smallest doc_id that links lead to, the document's
    own included. Texts without words share fingerprint zero and are linked
    like others. Rows without a doc_id get a null component. Repeated rows
    each get a row; an empty table gives none.
    """
    prints = checkpointed(fingerprints(docs, size))
    distinct = checkpointed(prints.groupBy("fp").agg(F.min("doc_id").alias("id"))
                            .where(F.col("id").isNotNull()))
    groups = components(near_links(distinct, distance))
    named = distinct.join(groups, "id", "left").select(
        F.col("fp").alias("_fp"), F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, F.col("fp") == F.col("_fp"), "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, with only the lowest doc_id of each near-duplicate group."""
    groups = group_near_duplicates(docs)
    return drop_documents(docs, groups.where("doc_id != component_id").select("doc_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return group_near_duplicates(read_table(spark, folder, "documents"))
