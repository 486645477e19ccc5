"""Near-duplicate documents by SetSketch registers.

A document is the set of its distinct lower-cased word shingles; two documents
are linked when their sets' Jaccard similarity reaches a threshold, and a group
is whatever links connect.

1. Each set is reduced to ``REGISTERS`` registers. A register keeps the smallest
   exponentially distributed hash of the set, rounded to a power of ``BASE`` and
   truncated to 16 bits, so equal sets have equal registers, registers of a union
   are the registers' maxima, and similar sets agree in many of them.
2. Documents with equal sets collapse into one node, which keeps groups of exact
   copies, however large, out of everything that follows.
3. ``ROWS_PER_BAND`` registers form a band. Nodes that agree in a band are
   candidates; each of them is paired with the bucket's leader only, so a bucket
   of n nodes gives n - 1 pairs, not n squared.
4. The joint likelihood of both sketches discards pairs that are far below the
   threshold, and the full sets decide about the rest.
5. Buckets that still span several groups choose other leaders and go through
   steps 3 and 4 again, until a round finds few new links.
6. The nodes of buckets that are still undecided, such as texts on one template that
   are almost alike, are joined on their rarest shingles. Two sets that reach the
   threshold always share one of these, so no link between such nodes is missed.

Two sets at a similarity of 0.8 share no band with a probability of 5e-8.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.llm.words import mix, scan, shingle_sets, slices, text_bytes
from taxilens.operators.graph import connected_components
from taxilens.operators.joins import bounded_broadcast
from taxilens.storage import StepTables

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
REGISTERS = 128
ROWS_PER_BAND = 4
BASE = 1.001
RATE = 20.0
#: A pair is discarded when its best similarity is this much likelier, in
#: log-likelihood, than any similarity from the threshold upwards.
DISCARD_MARGIN = 8.0
#: Leaders go on as long as a round finds a link for one in so many undecided groups.
GROUPS_PER_LINK = 10
#: Counters of shingles that tell rare ones from common ones; several shingles may share one.
COUNTERS = 1 << 20

_MULTIPLIERS = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 63, REGISTERS, dtype=np.uint64) | np.uint64(1)


def registers(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The 16-bit registers of each set; ``hashes`` holds the sets one after another."""
    out = np.zeros((len(sizes), REGISTERS), dtype="<u2")
    filled = sizes > 0
    if filled.any():
        starts = (np.cumsum(sizes) - sizes)[filled]
        for i, by in enumerate(_MULTIPLIERS):
            least = (np.minimum.reduceat(hashes * by, starts).astype(np.float64) + 1) / 2.0**64
            exponential = -np.log1p(-np.minimum(least, 1 - 1e-16)) / RATE
            out[filled, i] = np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535)
    return out


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in slices(batches):
            hashes, sizes = shingle_sets(words, size)
            ends = np.cumsum(sizes)
            keys = np.zeros((len(sizes), 2), dtype=np.uint64)
            for k in range(2):
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(k)), dtype=np.uint64)])
                keys[:, k] = sums[ends] - sums[ends - sizes]
            sketches = registers(hashes, sizes)
            some = sizes > 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc"),
                    batch.column("row_key"),
                    pa.array(sizes, pa.int64()),
                    pa.array([k.tobytes() if s else None for k, s in zip(keys, some)], pa.binary()),
                    pa.array([r.tobytes() if s else None for r, s in zip(sketches, some)], pa.binary()),
                ],
                ["doc", "row_key", "n_shingles", "node", "registers"],
            )

    return run


def similarity_likely(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, least: float) -> np.ndarray:
    """Whether the registers of two sets leave room for a Jaccard similarity of ``least`` or more.

    The similarity's likelihood follows from how many registers are larger in
    one sketch, larger in the other, or equal, given the sets' sizes.
    """
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    share = (size_a / (size_a + size_b))[:, None]
    grid = np.linspace(0, 1, 101)[None, :]
    possible = grid <= np.minimum(share / (1 - share), (1 - share) / share) + 1e-9

    def larger(x):
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    p, q = larger(share - (1 - share) * grid), larger((1 - share) - share * grid)
    tiny = 1e-9
    fit = more * np.log(p + tiny) + less * np.log(q + tiny)
    fit += (REGISTERS - more - less) * np.log(np.maximum(1 - p - q, tiny))
    fit = np.where(possible, fit, -np.inf)
    return fit[:, grid[0] >= least - 0.005].max(axis=1) >= fit.max(axis=1) - DISCARD_MARGIN


def _likely(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (
                    np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype="<u2").reshape(-1, REGISTERS)
                    for c in ("registers_a", "registers_b")
                )
                sizes = (batch.column(c).to_numpy().astype(float) for c in ("size_a", "size_b"))
                likely = pa.array(similarity_likely(a, b, *sizes, least))
                yield batch.select(["a", "b", "key_a", "key_b"]).filter(likely)

    return run


def _linked(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in slices(batches, "text_a"):
            a, size_a = shingle_sets(words, size)
            b, size_b = shingle_sets(scan(*text_bytes(batch.column("text_b"))), size)
            pairs = np.arange(len(size_a))
            both = np.concatenate([a, b])
            owner = np.concatenate([np.repeat(pairs, size_a), np.repeat(pairs, size_b)])
            order = np.lexsort((both, owner))
            both, owner = both[order], owner[order]
            twice = (both[1:] == both[:-1]) & (owner[1:] == owner[:-1])
            common = np.bincount(owner[1:][twice], minlength=len(pairs))
            linked = 100 * common >= percent * (size_a + size_b - common)
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    return run


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    similarity_percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the document's group, and ``kept``
    marks the rows that carry it. Null and wordless texts have no shingles and
    are groups of their own. Repeated rows share a group and a ``kept`` value; a
    null id is never a group's smallest unless the group has no other, in which
    case ``component_id`` is null and the row is kept. Other columns are ignored.
    """
    spark = docs.sparkSession
    steps = StepTables(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).withColumn(
        "row_key", F.xxhash64("doc", "text")
    )
    id_type = texts.schema["doc"].dataType.simpleString()
    sketches = steps.put(
        texts.mapInArrow(
            _sketch(shingle_words), f"doc {id_type}, row_key long, n_shingles long, node binary, registers binary"
        )
    )
    nodes = steps.put(
        sketches.where("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.min("doc").alias("least_doc"),
            F.min_by("row_key", F.struct(F.col("doc").isNull(), "doc", "row_key")).alias("row_key"),
            F.first("n_shingles").alias("size"),
            F.first("registers").alias("registers"),
        )
    )
    width = 2 * ROWS_PER_BAND
    bands = F.array(
        *(
            F.xxhash64(F.lit(b), F.substring("registers", b * width + 1, width))
            for b in range(REGISTERS // ROWS_PER_BAND)
        )
    )
    buckets = steps.put(nodes.select("node", F.explode(bands).alias("band")))
    groups = None
    last = False
    for turn in itertools.count():
        buckets = steps.put(_undecided(buckets, groups))
        if buckets.isEmpty():
            break
        if last:
            pairs = _pairs_by_rare_shingles(steps, buckets, nodes, texts, shingle_words, similarity_percent)
        else:
            pairs = _leader_pairs(buckets, turn)
        found = steps.put(_confirmed(steps, pairs, nodes, texts, shingle_words, similarity_percent))
        new = found.count()
        if new:
            links = found.select(F.col("a").alias("src"), F.col("b").alias("dst"))
            # Earlier links count as one from each node to its group's least, which takes fewer steps to follow.
            groups = connected_components(spark, links if groups is None else links.union(groups))
        if last:
            break
        last = new * GROUPS_PER_LINK < buckets.select("component").distinct().count()
    if groups is None:
        groups = nodes.select("node", F.col("node").alias("component")).limit(0)
    grouped = nodes.join(groups, "node", "left").select(
        "node", "least_doc", F.coalesce("component", "node").alias("component")
    )
    least = grouped.groupBy("component").agg(F.min("least_doc").alias("least"))
    labels = steps.put(grouped.join(least, "component").select("node", "least"))
    result = sketches.join(labels, "node", "left").select(
        F.col("doc").alias(id_col),
        "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc")).otherwise(F.col("least")).alias("component_id"),
    )
    steps.release(keep=[result])
    return result.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def _undecided(buckets: DataFrame, groups: DataFrame | None) -> DataFrame:
    """The rows (band, node, component) of the buckets whose nodes aren't all in one group yet."""
    rows = buckets.select("band", "node")
    if groups is None:
        rows = rows.withColumn("component", F.col("node"))
    else:
        rows = rows.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (
        rows.groupBy("band")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low <> high")
        .select("band")
    )
    return rows.join(mixed, "band", "left_semi")


def _leader_pairs(buckets: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b) of nodes in different groups, b being the leader of a bucket that holds a.

    At first one order of the nodes chooses the leaders of all buckets, so that most
    buckets of a group agree; later each bucket has an order of its own, so that a node
    meets several leaders.
    """
    order = F.xxhash64("node", "band", F.lit(turn)) if turn else F.xxhash64("node")
    leader = F.min_by(F.struct("node", "component"), F.struct(order, "node"))
    leaders = buckets.groupBy("band").agg(leader.alias("leader")).select(
        "band", F.col("leader.node").alias("b"), F.col("leader.component").alias("of_b")
    )
    return (
        buckets.join(leaders, "band")
        .where(F.col("component") != F.col("of_b"))
        .select(F.greatest("node", "b").alias("a"), F.least("node", "b").alias("b"))
        .distinct()
    )


def _shingle_counts(size: int):
    """How often each counter's shingles occur in a task's texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.int64)
        for _, words in slices(batches):
            hashes, _ = shingle_sets(words, size)
            counts += np.bincount((hashes % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "n"])

    return run


def _rarest(size: int, percent: int, counts: np.ndarray):
    """Each set's rarest shingles, as many as a similar set has to share one of.

    If a shingle is the rarest that two similar sets share, the rarer ones of each set are
    missing in the other, which leaves room for a partner of ``reach / percent`` shingles at most.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in slices(batches):
            hashes, sizes = shingle_sets(words, size)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((hashes, counts[(hashes % np.uint64(COUNTERS)).astype(np.int64)], owner))
            place = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            kept = place < (sizes + (-percent * sizes // 100) + 1)[owner]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("node").take(pa.array(owner[kept])),
                    pa.array(hashes[order][kept].view(np.int64)),
                    pa.array((100 * sizes[owner] - (100 + percent) * place)[kept], pa.int64()),
                ],
                ["node", "shingle", "reach"],
            )

    return run


def _within_reach(percent: int) -> Column:
    return (F.col("size_b") * percent <= F.col("reach_a")) & (F.col("size_a") * percent <= F.col("reach_b"))


def _meetings(rare: DataFrame, percent: int) -> DataFrame:
    """The groups (shingle, of_a, of_b) whose nodes may share ``shingle`` as their rarest one.

    Node a is the smaller one of a pair: its shingle has to leave room for a partner of its own
    size, so that shingles which many groups share rarely count on that side.
    """

    def groups(rows: DataFrame, x: str) -> DataFrame:
        return rows.groupBy("shingle", F.col("of").alias(f"of_{x}")).agg(
            F.min("size").alias(f"size_{x}"), F.max("reach").alias(f"reach_{x}")
        )

    return (
        groups(_smaller(rare, percent), "a")
        .join(groups(rare, "b"), "shingle")
        .where((F.col("of_a") != F.col("of_b")) & _within_reach(percent))
        .select("shingle", "of_a", "of_b")
    )


def _smaller(rare: DataFrame, percent: int) -> DataFrame:
    """The rows that leave room for a partner that is as large or larger."""
    return rare.where(F.col("size") * percent <= F.col("reach"))


def _pairs_by_rare_shingles(
    steps: StepTables, buckets: DataFrame, nodes: DataFrame, texts: DataFrame, size: int, percent: int
) -> DataFrame:
    """All pairs (a, b) of nodes in undecided buckets and different groups that may reach the similarity."""
    left = steps.put(buckets.select("node", "component").distinct().join(nodes.select("node", "row_key", "size"), "node"))
    own = texts.join(bounded_broadcast(left.select("row_key", "node")), "row_key").dropDuplicates(["node"])
    own = steps.put(own.select("node", "text"))
    counts = np.zeros(COUNTERS, dtype=np.int64)
    counted = own.mapInArrow(_shingle_counts(size), "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    found = counted.toArrow()  # at most COUNTERS rows
    counts[found.column("counter").to_numpy()] = found.column("n").to_numpy()
    rare = own.mapInArrow(_rarest(size, percent, counts), "node binary, shingle long, reach long")
    rare = steps.put(rare.join(left.select("node", "size", F.xxhash64("component").alias("of")), "node"))
    small, large = (
        rows.select("shingle", *(F.col(c).alias(f"{c}_{x}") for c in ("node", "size", "reach", "of")))
        for x, rows in (("a", _smaller(rare, percent)), ("b", rare))
    )
    in_order = F.struct("size_a", "node_a") < F.struct("size_b", "node_b")
    # Groups meet before their nodes do: a large group of copies, all linked, gives no pairs within itself.
    return (
        small.join(_meetings(rare, percent), ["shingle", "of_a"])
        .join(large, ["shingle", "of_b"])
        .where(in_order & _within_reach(percent))
        .select(F.greatest("node_a", "node_b").alias("a"), F.least("node_a", "node_b").alias("b"))
        .distinct()
    )


def _confirmed(
    steps: StepTables, pairs: DataFrame, nodes: DataFrame, texts: DataFrame, size: int, percent: int
) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""

    def side(x: str) -> DataFrame:
        return nodes.select(
            F.col("node").alias(x),
            F.col("row_key").alias(f"key_{x}"),
            F.col("size").alias(f"size_{x}"),
            F.col("registers").alias(f"registers_{x}"),
        )

    alike = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    likely = steps.put(
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(alike)
        .mapInArrow(_likely(percent / 100), "a binary, b binary, key_a long, key_b long")
    )
    needed = likely.select(F.explode(F.array("key_a", "key_b")).alias("row_key")).distinct()
    own = steps.put(texts.join(bounded_broadcast(steps.put(needed)), "row_key").select("row_key", "text"))
    return (
        likely.join(own.select(F.col("row_key").alias("key_a"), F.col("text").alias("text_a")), "key_a")
        .join(own.select(F.col("row_key").alias("key_b"), F.col("text").alias("text_b")), "key_b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(_linked(size, percent), "a binary, b binary")
        .distinct()
    )
