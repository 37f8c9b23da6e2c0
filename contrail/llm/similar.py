"""Link documents whose sets of word 5-grams are nearly equal, exactly, and find the groups that links form.

The similarity is Jaccard's: the share of common 5-grams among all 5-grams of two documents.
Documents with equal sets are one node from the start. A node can have a partner only if
enough of its 5-grams occur in other nodes as well, which a sample fixed by their hashes decides
without loss. For the nodes left, the rarest 5-grams name the candidates, whose sets are
compared in the order of a prefix tree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.common import Rolling, Words, bounded, mixed, stored

WORDS = 5
PERCENT = 80
TEXT_BYTES = 2 << 20
"""Text whose n-grams are worked out at once; they take many times its size."""
SPARE = 20
"""One in so many 5-grams is added to the sample of each document; each further one must be shared too."""


def shingles(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of all texts as 64-bit hashes in ascending order, and where each text's start.

    A text with fewer words is one n-gram; a text without words has none.
    """
    w = Words(texts, lower=True)
    codes, owner = w.hashes(), w.owners()
    last = w.first[1:][owner]
    starts = np.flatnonzero((np.arange(len(codes)) + words <= last) | (np.arange(len(codes)) == w.first[:-1][owner]))
    grams = Rolling(codes).slices(starts, np.minimum(starts + words, last[starts])).view(np.int64)
    owner = owner[starts]
    order = np.lexsort([grams, owner])
    grams, owner = grams[order], owner[order]
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(grams) != 0) | (np.diff(owner) != 0)
    return grams[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _names(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(grams.view(np.uint64)), dtype=np.uint64)])
    return mixed(np.diff(sums[starts]) + np.diff(starts).astype(np.uint64)).view(np.int64)


def _least(n, percent: int):
    """The fewest common n-grams that a set of size n can share with a partner."""
    return (n * percent + 99) // 100


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, limit=TEXT_BYTES):
        grams, starts = shingles(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("version"), pa.array(np.diff(starts)), pa.array(_names(grams, starts))], ["id", "version", "n", "node"])


def _sample(percent: int):
    """The n-grams with the smallest hashes: so many that partners share some of them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, limit=TEXT_BYTES):
            grams, starts = shingles(batch.column("text"))
            n, names = np.diff(starts), _names(grams, starts)
            take = np.where(n > 0, np.minimum(n - _least(n, percent) + np.maximum(n // SPARE, 1), n), 0)
            nth = np.arange(len(grams)) - np.repeat(starts[:-1], n)
            kept = nth < np.repeat(take, n)
            yield pa.RecordBatch.from_arrays([pa.array(grams[kept]), pa.array(np.repeat(names, n)[kept])], ["gram", "node"])

    return run


def _shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many n-grams each node shares with other nodes. Rows come in order of n-gram and node."""
    gram, node, told = np.zeros(0, np.int64), np.zeros(0, np.int64), False
    for batch in batches:
        old = len(gram)
        gram = np.concatenate([gram, batch.column("gram").to_numpy()])
        node = np.concatenate([node, batch.column("node").to_numpy()])
        new = np.ones(len(gram), bool)
        new[1:] = (np.diff(gram) != 0) | (np.diff(node) != 0)
        gram, node = gram[new], node[new]
        if not len(gram):
            continue
        begin = np.flatnonzero(np.diff(gram, prepend=gram[0] ^ 1))
        many = np.repeat(np.diff(np.append(begin, len(gram))) > 1, np.diff(np.append(begin, len(gram))))
        count = many.copy()
        if old and told:
            count[0] = False
        told = bool(many[-1])
        nodes, counts = np.unique(node[count], return_counts=True)
        gram, node = gram[-1:], node[-1:]
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(counts)], ["node", "shared"])


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, limit=TEXT_BYTES):
        grams, starts = shingles(batch.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(grams))
        rows = pa.RecordBatch.from_arrays([pa.array(_names(grams, starts)), pa.array(np.diff(starts)), lists], ["name", "n", "grams"])
        yield rows.filter(pa.compute.equal(rows.column("name"), batch.column("wanted")))


class Walk:
    """Overlaps of one set with others that come in lexicographic order, which is a walk through their prefix tree.

    What two successive sets have in common at their start is a shared path: its overlap is
    taken over. A branch ends as soon as the n-grams left on it cannot reach the overlap needed.
    """

    STEP = 64

    def __init__(self, grams: np.ndarray, percent: int):
        self.own, self.percent = grams, percent
        self.path, self.hits = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def __call__(self, other: np.ndarray) -> bool:
        need = -(-self.percent * (len(self.own) + len(other)) // (100 + self.percent))
        common = min(len(self.path), len(other))
        differ = np.flatnonzero(self.path[:common] != other[:common])
        at = int(differ[0]) if len(differ) else common
        hits = [self.hits[: at + 1]]
        total = int(self.hits[at])
        while at < len(other) and total + len(other) - at >= need:
            part = other[at : at + self.STEP]
            place = np.minimum(np.searchsorted(self.own, part), len(self.own) - 1)
            hits.append(total + np.cumsum(self.own[place] == part))
            total, at = int(hits[-1][-1]), at + len(part)
        self.path, self.hits = other[:at], np.concatenate(hits)
        return at == len(other) and total >= need


def _compare(percent: int):
    """The pairs that are similar. A group's own set comes first, then its candidates in order."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk, group = None, None
        for batch in batches:
            pairs = []
            lists = batch.column("grams")
            edges, values = lists.offsets.to_numpy(), lists.values.to_numpy()
            for i, key in enumerate(zip(*(batch.column(c).to_pylist() for c in ("left", "salt", "right")))):
                grams = values[edges[i] : edges[i + 1]]
                if key[:2] != group:
                    group, walk = key[:2], Walk(grams.copy(), percent)
                elif walk(grams):
                    pairs.append((key[0], key[2]))
            found = np.array(pairs, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["left", "right"])

    return run


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the pairs (left, right), those whose sets are similar. A left node with many partners is spread over tasks."""
    pairs = pairs.withColumn("salt", F.pmod(F.col("right"), F.lit(64)))
    others = pairs.join(sets.select(F.col("node").alias("right"), "grams"), "right").select("left", "salt", F.lit(1).alias("kind"), "right", "grams")
    heads = pairs.select("left", "salt").distinct().join(sets.select(F.col("node").alias("left"), "grams"), "left")
    both = heads.select("left", "salt", F.lit(0).alias("kind"), F.col("left").alias("right"), "grams").unionByName(others)
    return both.repartition("left", "salt").sortWithinPartitions("left", "salt", "kind", "grams").mapInArrow(_compare(percent), "left long, right long")


def groups(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``label``.

    Every round takes over the smallest label among neighbours and then the label of that
    label, so long chains shorten quickly. It ends when a round changes nothing.
    """
    both = stored(links.union(links.select("right", "left")).distinct(), "links")
    labels = stored(both.groupBy(F.col("left").alias("node")).agg(F.min(F.least("left", "right")).alias("label")), "labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("right"), "label"), "right").groupBy(F.col("left").alias("node")).agg(F.min("label").alias("near"))
        step = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("label").alias("far"))
        step = stored(step.join(jump, "next").select("node", "label", F.least("next", "far").alias("new")), "labels")
        labels = step.select("node", F.col("new").alias("label"))
        if step.where("new != label").isEmpty():
            return labels


def _reach(a: str, b: str, percent: int) -> Column:
    """Whether two nodes can be similar if this is their first common n-gram: ``left`` counts those from here on."""
    return (100 + percent) * F.least(f"{a}.left", f"{b}.left") >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def link_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """Group documents that links connect; two documents link when at least ``percent`` % of their 5-grams are common.

    Letters A to Z are lower-cased; words are separated by ASCII white space. Returns ``key``,
    ``n_shingles`` and ``component_id``, the smallest key that links can reach, for each row of ``docs``.
    No link between different sets is lost, and no group is paired with itself: first each
    candidate is compared with one node for each of its rarest n-grams, then only candidates
    that are still in different groups are compared.

    A NULL text, like one without words, links with nothing. Repeated rows link with each other.
    NULL keys are never the smallest. An empty table gives no rows; other columns are not read.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("version"))
    kind = rows.schema["id"].dataType.simpleString()
    nodes = stored(rows.mapInArrow(_describe, f"id {kind}, version long, n long, node long"), "shingle-sets")

    sample = rows.select("text").mapInArrow(_sample(percent), "gram long, node long")
    shared = sample.repartition("gram").sortWithinPartitions("gram", "node").mapInArrow(_shared, "node long, shared long")
    shared = shared.groupBy("node").agg(F.sum("shared").alias("shared"))
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "version", "n")).alias("first")
    enough = F.greatest(F.expr(f"(first.n * {percent} + 99) div 100 div {SPARE}"), F.lit(1))
    wanted = nodes.where("n > 0").groupBy("node").agg(first).join(shared, "node").where(F.col("shared") >= enough)
    wanted = wanted.select(F.col("first.id").alias("id"), F.col("first.version").alias("version"), F.col("node").alias("wanted"))
    same = F.col("d.id").eqNullSafe(F.col("w.id")) & (F.col("d.version") == F.col("w.version"))
    texts = rows.alias("d").join(wanted.alias("w"), same).select("d.id", "d.version", "text", "wanted").dropDuplicates(["id", "version"])
    numbered = texts.mapInArrow(_sets, "name long, n long, grams array<long>").withColumn("node", F.monotonically_increasing_id())
    sets = stored(numbered, "candidate-sets")

    grams = sets.select("node", "n", F.explode("grams").alias("gram")).withColumn("nodes", F.count("*").over(Window.partitionBy("gram")))
    own = Window.partitionBy("node")
    rare = grams.where("nodes > 1").withColumns({"common": F.count("*").over(own), "nth": F.row_number().over(own.orderBy("nodes", "gram"))})
    rare = stored(rare.where(F.expr(f"nth <= common - (n * {percent} + 99) div 100 + 1")).select("gram", "node", "n", (F.col("n") - F.col("common")).alias("alone"), (F.col("common") - F.col("nth") + 1).alias("left")), "rare-shingles")

    hub = rare.groupBy("gram").agg(F.min(F.struct("alone", "node", "n", "left")).alias("hub"))
    pairs = rare.alias("a").join(hub, "gram").where((F.col("node") != F.col("hub.node")) & _reach("a", "hub", percent))
    pairs = stored(pairs.select(F.col("hub.node").alias("left"), F.col("node").alias("right")).distinct(), "hub-pairs")
    links = stored(similar_pairs(pairs, sets, percent), "hub-links")
    labels = groups(links)

    named = rare.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    split = named.groupBy("gram").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("gram")
    named = stored(named.join(split, "gram"), "split-shingles")
    a, b = named.alias("a"), named.alias("b")
    cross = (F.col("a.gram") == F.col("b.gram")) & (F.col("a.label") < F.col("b.label")) & _reach("a", "b", percent)
    rest = a.join(b, cross).select(F.col("a.node").alias("left"), F.col("b.node").alias("right")).distinct()
    tested = pairs.union(pairs.select("right", "left"))
    more = stored(similar_pairs(stored(rest.join(tested, ["left", "right"], "left_anti"), "cross-pairs"), sets, percent), "cross-links")
    if not more.isEmpty():
        labels = groups(links.union(more))

    smallest = nodes.where("n > 0").groupBy("node").agg(F.min("id").alias("own"))
    linked = sets.select("node", "name").join(labels, "node").select(F.col("name").alias("node"), "label").join(smallest, "node")
    joint = linked.groupBy("label").agg(F.min("own").alias("joint"))
    least = smallest.join(linked.select("node", "label").join(joint, "label"), "node", "left").select("node", F.coalesce("joint", "own").alias("least"))
    found = nodes.join(least, "node", "left")
    return found.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id"))
