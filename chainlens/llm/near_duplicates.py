"""Near-duplicate documents by weighted Jaccard similarity of their five-word shingles.

1. Signatures (BagMinHash). Every shingle owns independent Poisson processes over the
   plane of time and weight, one for each dyadic weight range (0,1], (1,2], (2,4], ... A
   document sees the points below its shingle's count, and each signature position holds
   the earliest point that falls to it. Two signatures agree at a position with a
   probability equal to the documents' weighted Jaccard similarity.
2. Bands. Documents that agree in all positions of a band are candidates.
3. Verification. Candidates are compared by the exact overlap of their shingle multisets.
   A bucket's members are first compared with one leader, which settles most groups of
   copies at one comparison per member. Where members of different classes are left, they
   are compared in blocks of bounded size: a task gets two blocks, counts all overlaps at
   once and returns only the links that connect its texts. So no pairs are ever written
   or shuffled, and no connection between different texts is lost.

Exact copies are one node throughout. Classes are connected components of the links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.hashing import Words, mix, run_starts, runs
from chainlens.llm.tables import sieve, store
from chainlens.operators.graph import components

SHINGLE = 5
SIMILARITY = 0.8
#: 24 bands of 5 positions: a pair at similarity 0.8 shares no band once in 14,000 pairs.
BANDS, ROWS = 24, 5
#: Texts handled at once inside a task hold about so many characters.
BATCH_CHARS = 4_000_000
#: A block for comparison holds texts of about so many bytes, each counted with TEXT_LOAD
#: more, which also bounds their number.
BLOCK_LOAD, TEXT_LOAD = 4_000_000, 4_000
#: Different shingles counted at once in a block.
COLUMNS = 4096
_U = np.uint64


def bags(words: Words, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every text's shingle multiset as (text index, shingle hash, count), by text.

    A text of fewer than five words has one shingle, all its words."""
    starts = run_starts(words.first, length)
    doc = words.doc()[starts]
    keys = runs(words.hashes, length)[starts] if len(starts) else np.zeros(0, _U)
    sizes = np.diff(words.first)
    for i in np.flatnonzero((sizes > 0) & (sizes < length)):
        own = words.hashes[words.first[i]:words.first[i + 1]]
        doc, keys = np.append(doc, i), np.append(keys, runs(own, len(own)))
    if not len(keys):
        return doc.astype(np.int64), keys, np.zeros(0, np.int64)
    order = np.lexsort((keys, doc))
    doc, keys = doc[order], keys[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(doc) != 0) | (keys[1:] != keys[:-1])]))
    return doc[new], keys[new], np.diff(np.append(new, len(keys)))


def signatures(n: int, doc: np.ndarray, keys: np.ndarray, counts: np.ndarray,
               size: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash signatures of ``n`` multisets, as an (n, size) array of point hashes."""
    best = np.full(n * size, np.inf)
    mark = np.zeros(n * size, _U)
    levels = np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64) + 1
    which = np.repeat(np.arange(len(keys)), levels)
    level = np.arange(len(which)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0.0, 2.0 ** (level - 1))
    width = np.where(level == 0, 1.0, low)
    seed = mix(keys[which] + mix(level.astype(_U) + _U(1)))
    owner, weight, time = doc[which], counts[which].astype(float), np.zeros(len(which))
    turn = 0
    while len(seed):
        turn += 1
        draw = mix(seed + _U(turn * 0x9E3779B97F4A7C15 % (1 << 64)))
        time = time - np.log(((draw >> _U(11)).astype(float) + 0.5) / 2.0 ** 53) / width
        place = mix(draw)
        slot = owner * size + (place % _U(size)).astype(np.int64)
        height = low + width * ((mix(place) >> _U(11)).astype(float) / 2.0 ** 53)
        seen = np.flatnonzero((height < weight) & (time < best[slot]))
        # the earliest point of each slot wins; later duplicates of a slot are overwritten
        seen = seen[np.argsort(-time[seen], kind="stable")]
        best[slot[seen]], mark[slot[seen]] = time[seen], draw[seen]
        limit = best.reshape(n, size).max(axis=1)
        live = time < limit[owner]
        seed, owner, weight, time = seed[live], owner[live], weight[live], time[live]
        low, width = low[live], width[live]
    return mark.reshape(n, size)


def batches(source: Iterator[pa.RecordBatch], chars: int = BATCH_CHARS,
            column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of the input whose texts hold about ``chars`` bytes (one row at least)."""
    for batch in source:
        sizes = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(batch[column]), 0).to_numpy(False))
        start = 0
        while start < len(batch):
            done = sizes[start - 1] if start else 0
            stop = max(int(np.searchsorted(sizes, done + chars)), start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def _banded(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches(source):
        words = Words(batch["text"].to_pylist())
        marks = signatures(len(words), *bags(words)).reshape(len(words), BANDS, ROWS)
        keys = np.zeros((len(words), BANDS), _U) + np.arange(BANDS, dtype=_U)
        for row in range(ROWS):
            keys = mix(keys * _U(0x9E3779B97F4A7C15) + marks[:, :, row])
        empty = np.diff(words.first) == 0
        lists = [None if e else k for e, k in zip(empty, keys.view(np.int64))]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["node"], pa.array(lists, pa.list_(pa.int64()))],
            ["doc_id", "node", "bands"])


def _verified(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose shingle multisets overlap enough."""
    for part in batches(source, BATCH_CHARS // 2, "text"):
        n = len(part)
        both = part["text"].to_pylist() + part["leader_text"].to_pylist()
        known: dict[str, int] = {}
        place = np.array([known.setdefault(t, len(known)) for t in both])
        doc, keys, counts = bags(Words(list(known)))
        edge = np.searchsorted(doc, np.arange(len(known) + 1))
        total = np.add.reduceat(np.append(counts, 0), np.minimum(edge[:-1], len(counts)))
        keep = []
        for i in range(n):
            a, b = place[i], place[n + i]
            if min(total[a], total[b]) < SIMILARITY * max(total[a], total[b]):
                keep.append(False)
                continue
            _, x, y = np.intersect1d(keys[edge[a]:edge[a + 1]], keys[edge[b]:edge[b + 1]],
                                     assume_unique=True, return_indices=True)
            shared = np.minimum(counts[edge[a] + x], counts[edge[b] + y]).sum()
            keep.append(bool(shared >= SIMILARITY * (total[a] + total[b] - shared)))
        yield part.select(["leader", "node"]).filter(pa.array(keep, pa.bool_()))


def _links(members: DataFrame, texts: DataFrame) -> DataFrame | None:
    """Verified (leader, node) links that connect the similar members of every bucket.

    ``members``: (bucket, node, weight). First every member is compared with its bucket's
    leader, the one of greatest weight. Buckets whose other members are not of one class
    by then are compared block by block."""
    leader = F.max(F.struct("weight", "node"))["node"].alias("leader")
    led = store(members.join(members.groupBy("bucket").agg(leader), "bucket").where("node <> leader"), "led")
    if led.isEmpty():
        return None
    compared = (led.select("leader", "node").distinct().join(texts, "node")
                .join(texts.select(F.col("node").alias("leader"), F.col("text").alias("leader_text")), "leader"))
    links = store(compared.mapInArrow(_verified, "leader binary, node binary"), "links")
    sizes = texts.select("node", F.col("node").alias("class"), F.octet_length("text").alias("bytes"))
    classes = store(_joined(sizes, links), "classes")
    blocks = _blocks(led, classes).join(texts, "node")
    rest = blocks.groupBy("bucket", "low", "high").applyInArrow(_connected, "leader binary, node binary")
    return links.union(store(rest.distinct(), "block-links"))


def _blocks(led: DataFrame, classes: DataFrame) -> DataFrame:
    """Members of undecided buckets, once for each pair of blocks that needs comparing.

    The members of the leader's class and all others are dealt into blocks of bounded size
    (numbered from 0 up and from -1 down). Every block of others meets all blocks; blocks of
    the leader's class, already connected, do not meet each other."""
    named = (led.join(classes, "node")
             .join(classes.select(F.col("node").alias("leader"), F.col("class").alias("main")), "leader")
             .withColumn("load", F.col("bytes") + TEXT_LOAD))
    other = F.col("class") != F.col("main")
    plan = named.groupBy("bucket").agg(
        F.min("class").alias("least"), F.max("class").alias("most"),
        F.ceil(F.sum(F.when(other, F.col("load"))) / BLOCK_LOAD).alias("others"),
        F.ceil(F.coalesce(F.sum(F.when(~other, F.col("load"))), F.lit(0)) / BLOCK_LOAD).alias("mains"),
    ).where("least <> most").select("bucket", "others", "mains")
    dealt = named.join(plan, "bucket").withColumn("own", F.when(
        other, -1 - F.pmod(F.xxhash64("node"), "others")).otherwise(F.pmod(F.xxhash64("node"), F.greatest("mains", F.lit(1)))))
    met = F.when(other, F.sequence(-F.col("others"), F.col("mains") - 1)).otherwise(
        F.sequence(-F.col("others"), F.lit(-1).cast("bigint")))
    return dealt.select("bucket", "node", "class", "own", F.explode(met).alias("met")).select(
        "bucket", "node", "class", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"))


def overlaps(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that each pair of texts shares, as a matrix, and the shingles of each text.

    A shingle's second occurrence in a text counts as a shingle of its own, and so on, so
    that plain set overlaps are multiset overlaps."""
    doc, keys, counts = bags(Words(texts))
    turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    doc, keys = np.repeat(doc, counts), mix(np.repeat(keys, counts) + turn.astype(_U))
    _, column, held = np.unique(keys, return_inverse=True, return_counts=True)
    total = np.bincount(doc, minlength=len(texts))
    common = held[column] > 1
    doc, column = doc[common], column[common]
    order = np.argsort(column, kind="stable")
    doc, column = doc[order], np.cumsum(np.diff(column[order], prepend=-1) != 0) - 1
    shared = np.zeros((len(texts), len(texts)), np.float32)
    edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + 1 + COLUMNS, COLUMNS))
    for part, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        held_by = np.zeros((len(texts), COLUMNS), np.float32)
        held_by[doc[a:b], column[a:b] - part * COLUMNS] = 1
        shared += held_by @ held_by.T
    return shared, total


def _connected(group: pa.Table) -> pa.Table:
    """Links that connect the similar texts of one pair of blocks: a spanning forest."""
    nodes = group["node"].to_pylist()
    shared, total = overlaps(group["text"].to_pylist())
    similar = shared >= SIMILARITY * (total[:, None] + total[None, :] - shared)
    _, own = np.unique(np.array([c.hex() for c in group["class"].to_pylist()]), return_inverse=True)
    similar &= own[:, None] != own[None, :]
    left, ends = np.ones(len(nodes), bool), []
    for root in range(len(nodes)):
        reached = [root] if left[root] else []
        left[root] = False
        while reached:
            at = reached.pop()
            new = np.flatnonzero(similar[at] & left)
            left[new] = False
            ends += [(nodes[at], nodes[i]) for i in new]
            reached += new.tolist()
    return pa.table({"leader": pa.array([a for a, _ in ends], pa.binary()),
                     "node": pa.array([b for _, b in ends], pa.binary())})


def _joined(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` after each leader and the nodes linked to it have taken their least class."""
    both = links.union(links.select("leader", F.col("leader").alias("node")))
    least = (both.join(classes, "node").groupBy("leader").agg(F.min("class").alias("least")))
    offers = both.join(least, "leader").groupBy("node").agg(F.min("least").alias("least"))
    return classes.join(offers, "node", "left").withColumn("class", F.coalesce("least", "class")).drop("least")


def _node(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def classify(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``n_links``, ``node`` and ``kept``.

    ``class_id`` is the least doc_id of the document's class, ``n_links`` the number of
    verified links of its text that served to connect the class, ``node`` a digest of its text. ``kept`` is
    true for the class's first document. Documents without words are nobody's duplicate:
    each is its own class and kept. A null doc_id never names a class if another does."""
    signed = store(docs.select("doc_id", "text", _node(F.col("text")).alias("node"))
                   .mapInArrow(_banded, "doc_id bigint, node binary, bands array<bigint>"),
                   "signatures")
    nodes = signed.where("bands IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    banded = store(nodes.select("node", F.explode("bands").alias("bucket")), "bands")
    shared = (banded.groupBy("bucket")
              .agg(F.count("*").alias("size"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("sum"))
              .where("size > 1"))
    # buckets with the same members are one bucket
    distinct = shared.groupBy("size", "sum").agg(F.min("bucket").alias("bucket"),
                                                 (F.count("*") * F.first("size")).alias("weight"))
    members = store(banded.join(distinct.select("bucket", "weight"), "bucket"), "members")
    weights = members.groupBy("node").agg(F.sum("weight").alias("weight"))
    members = store(members.select("bucket", "node").join(weights, "node"), "members")
    wanted = sieve(members.select("node").distinct())
    texts = store(docs.select(_node(F.col("text")).alias("node"), "text").where(wanted(F.col("node")))
                  .join(members.select("node").distinct(), "node", "left_semi")
                  .groupBy("node").agg(F.first("text").alias("text")), "candidate-texts")
    links = _links(members, texts)
    least = signed.where("bands IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    if links is None:
        labelled = least.select("*", F.col("node").alias("component"), F.lit(0).cast("bigint").alias("n_links"))
    else:
        ends = links.select(F.col("leader").alias("account"), "node")
        stars = ends.union(ends.select("account", F.col("account").alias("node")))
        joined = components(stars.select("node").distinct(), stars)
        counts = (links.select(F.explode(F.array("leader", "node")).alias("node"))
                  .groupBy("node").agg(F.count("*").alias("n_links")))
        labelled = (least.join(joined, "node", "left").join(counts, "node", "left")
                    .select("node", "doc_id", F.coalesce("component", "node").alias("component"),
                            F.coalesce("n_links", F.lit(0)).alias("n_links")))
    labelled = store(labelled, "components")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "node")
    first = store(labelled.groupBy("component").agg(F.min(order).alias("first")), "classes")
    named = store(labelled.join(first, "component").select(
        "node", "n_links", F.col("first.doc_id").alias("class_id"), F.col("first.node").alias("first")),
        "class-of-text")
    single = F.col("bands").isNull()
    return signed.join(named, "node", "left").select(
        "doc_id", F.when(single, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(single, F.lit(0)).otherwise(F.col("n_links")).alias("n_links"), "node",
        (single | (F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("node") == F.col("first"))))
        .alias("kept"))


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class, all columns kept.

    Of repeated rows with the same doc_id and text one stays. Documents without words all
    stay."""
    chosen = classify(docs).where("kept").select(F.col("doc_id").alias("__id"), F.col("node").alias("__node"))
    chosen = store(chosen.distinct(), "kept-documents")
    named = docs.withColumn("__text", _node(F.col("text")))
    stay = named.join(chosen, F.col("doc_id").eqNullSafe(F.col("__id"))
                      & (F.col("__text") == F.col("__node")), "left_semi")
    wordless = F.when(F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]"), F.lit(0)).otherwise(
        F.monotonically_increasing_id())
    return (stay.withColumn("__row", wordless).dropDuplicates(["doc_id", "__text", "__row"])
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
