"""Documents linked by the Jaccard similarity of their word n-grams.

N-grams have one global order: those with a rare word first, the most common
ones last.  Two sets that are similar enough share an n-gram among the first few of each, so only
documents that do are compared.  Among about twice as many first n-grams they
even share half, so a document that has fewer in common with all others
together, say a quotation, is left out first.  To keep a large family of copies
together, all documents that hold an n-gram among their first are sent to one of
them, their leader; a pair meets at the leader of any n-gram it shares.

The sets that meet are stored in a prefix tree and each is walked through it.
Sets below one node share the overlap counted so far, and a subtree is left as
soon as what remains cannot bring the overlap up to the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.llm import text as T
from tabulary.llm.components import connected_components, smallest_reachable
from tabulary.llm.groups import in_blocks, runs
from tabulary.llm.storage import discard, divided, keyed, materialize

WORDS = 3
PERCENT = 90
#: Words and n-grams whose counts decide the global order, and the share of a
#: batch's documents that must hold one for it to be considered.
COMMON_WORDS = 100_000
COMMON_NGRAMS = 50_000
COMMON_SHARE = 0.001
#: Chunks of text whose n-grams are counted together, and keys of each that are added up at once.
COUNTED_CHUNKS = 32
COUNTED_KEYS = 1 << 14
#: N-grams are brought together in so many parts, one after the other, to need less disk.
PARTS = 2
#: Texts or whole sets that a task passes to Python at once.
BATCH_ROWS = 1000
#: Sets compared at once; larger groups are split into blocks.
BLOCK = 1024
#: N-grams of a group, and bytes that tell which of its sets holds which n-gram; a group with more is compared in parts.
GROUP_NGRAMS = 1 << 21
HELD_BYTES = 1 << 24
#: Bits that tell which sets are needed for comparison; a set too many does no harm.
FILTER_BITS = 1 << 26


@dataclass
class Order:
    """Common words with a level that grows with their count, and common n-grams; both sorted by hash."""

    words: np.ndarray
    levels: np.ndarray
    ngrams: np.ndarray

    LAST = 63

    def of_words(self, words: np.ndarray) -> np.ndarray:
        """Level of each word; 0 for a rare one."""
        if not len(self.words):
            return np.zeros(len(words), np.uint64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.levels[at], np.uint64(0))

    def placed(self, ngrams: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Numbers that identify n-grams and sort them in global order."""
        ngrams = ngrams >> np.uint64(6)
        if len(self.ngrams):
            at = np.minimum(np.searchsorted(self.ngrams, ngrams), len(self.ngrams) - 1)
            levels = np.where(self.ngrams[at] == ngrams, np.uint64(self.LAST), levels)
        return ngrams | (levels << np.uint64(58))


NO_ORDER = Order(*np.zeros((3, 0), np.uint64))


def smallest_overlap(percent: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least intersection of sets of sizes a and b whose Jaccard similarity reaches ``percent``."""
    return -(-percent * (a + b) // (100 + percent))


def ngram_sets(chunk: T.Chunk, words: int, order: Order) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each document in global order, and their bounds.

    A document with fewer words than an n-gram has its whole sequence as one.
    """
    grams, first = T.windows(chunk, words)
    document = chunk.document_of_words()
    level = order.of_words(chunk.words)
    rarest = level[first]
    for k in range(1, words):
        rarest = np.minimum(rarest, level[first + k])
    grams = order.placed(grams, rarest)
    count = np.diff(chunk.word_bounds)
    short = np.flatnonzero((count > 0) & (count < words))
    if len(short):
        whole = T.segment_hash(np.where(np.isin(document, short), chunk.words, np.uint64(0)),
                               chunk.word_bounds[:-1][short])
        grams = np.concatenate([grams, order.placed(whole, np.zeros(len(short), np.uint64))])
    document = np.concatenate([document[first], short])
    by_document = np.lexsort((grams, document))
    grams, document = grams[by_document], document[by_document]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (document[1:] != document[:-1])
    return grams[new], np.searchsorted(document[new], np.arange(len(chunk) + 1))


def set_keys(grams: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Two numbers per set that differ for different sets."""
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(T.mix(grams ^ np.uint64(salt)), dtype=np.uint64)])
            for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F)]
    return [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def common_keys(counts: list[tuple[np.ndarray, np.ndarray]], least: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys that occur more than ``least`` times in all, and how often.

    ``counts`` are ascending keys with their counts.  They are added up one
    range of keys after the other, which needs little memory besides them.
    """
    cuts = max((keys for keys, _ in counts), key=len)[COUNTED_KEYS::COUNTED_KEYS]
    places = [np.concatenate([[0], np.searchsorted(keys, cuts), [len(keys)]]) for keys, _ in counts]
    found = []
    for i in range(len(cuts) + 1):
        parts = [(keys[p[i]:p[i + 1]], n[p[i]:p[i + 1]]) for (keys, n), p in zip(counts, places)]
        keys, which = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        n = np.bincount(which, np.concatenate([p[1] for p in parts]), len(keys)).astype(np.int64)
        found.append((keys[n > least], n[n > least]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def common_words_and_ngrams(texts: pa.Array, words: int) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    """Words and n-grams that are frequent in a stretch of ``texts``: whether they are n-grams, keys and counts."""
    def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, n = np.unique(keys, return_counts=True)
        return keys, n.astype(np.int32)

    counted = ((len(c), distinct(c.words), distinct(ngram_sets(c, words, NO_ORDER)[0])) for c in T.chunks(texts, T.LOWER))
    for stretch in batched(counted, COUNTED_CHUNKS):
        documents, of_words, of_grams = zip(*stretch)
        yield False, *common_keys(of_words, 2)
        yield True, *common_keys(of_grams, max(2, COMMON_SHARE * sum(documents)))


def global_order(texts: DataFrame, words: int) -> Order:
    """Order the n-grams by how common they and their words are in all texts.

    Only the order depends on these counts, so a common word or n-gram that is
    missed costs time, not links.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_gram, keys, n in common_words_and_ngrams(batch.column(0), words):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), is_gram)), pa.array(keys.view(np.int64)), pa.array(n)],
                    names=["is_gram", "key", "n"])

    counts = materialize(texts.mapInArrow(count, "is_gram boolean, key bigint, n bigint")
                              .groupBy("is_gram", "key").agg(F.sum("n").alias("n")), "ngram-order")

    def top(rows: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
        found = rows.orderBy(F.desc("n"), "key").limit(most).select("key", "n").toPandas()
        keys = found["key"].to_numpy(np.int64).view(np.uint64)
        by_key = np.argsort(keys)
        return keys[by_key], found["n"].to_numpy(np.int64)[by_key]

    common, n = top(counts.filter("not is_gram"), COMMON_WORDS)
    level = np.clip(np.log2(np.maximum(n, 1)), 1, Order.LAST - 1).astype(np.uint64)
    order = Order(common, level, top(counts.filter("is_gram"), COMMON_NGRAMS)[0])
    discard(counts)
    return order


class PrefixTree:
    """Sets in global order as paths from a root, one level per n-gram."""

    def __init__(self, sets: list[np.ndarray], size: np.ndarray):
        order = sorted(range(len(sets)), key=lambda i: sets[i].tolist())
        self.sets = [sets[i] for i in order]
        self.order = np.array(order)
        self.length = np.array([len(s) for s in self.sets])
        self.size = size[self.order]

    def level(self, first: np.ndarray, last: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
        """Children at ``depth`` of nodes that cover the sets ``first`` to ``last``:
        number of the parent, first and last set, n-gram."""
        count = last - first + 1
        parent = np.repeat(np.arange(len(first)), count)
        leaf = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[parent]
        going_on = self.length[leaf] > depth
        parent, leaf = parent[going_on], leaf[going_on]
        gram = np.array([self.sets[i][depth] for i in leaf], np.int64)
        new = np.ones(len(leaf), bool)
        new[1:] = (gram[1:] != gram[:-1]) | (parent[1:] != parent[:-1])
        heads = np.flatnonzero(new)
        tails = np.append(heads, len(leaf))[1:] - 1
        return parent[heads], leaf[heads], leaf[tails], gram[heads]


def tree_links(sets: list[np.ndarray], size: np.ndarray, held: np.ndarray, settled: np.ndarray,
               half: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of similar sets, those with both sets ``settled`` left out.

    ``sets`` hold numbers in global order, ``size`` the full size of each set,
    ``held`` tells which set holds which number and ``half`` which half of
    the group a set is from (pairs within a half may be left out; -1: none are).
    """
    tree = PrefixTree(sets, size)
    held, settled, half = held[tree.order], settled[tree.order], half[tree.order]
    n = len(sets)
    # open work: walker set x tree node, with the overlap counted so far;
    # pairs left to find have a set that is not settled, which walks
    first, last = np.zeros(1, np.int64), np.full(1, n - 1)
    walker = np.flatnonzero(~settled)
    node, overlap = np.zeros(len(walker), np.int64), np.zeros(len(walker), np.int64)
    found_a, found_b = [], []
    line = np.cumsum(~settled) - 1
    rank = np.cumsum(held[walker], axis=1, dtype=np.int32)  # n-grams of a walker up to each
    at_once = max(1, (1 << 22) // held.shape[1])
    depth = 0
    while len(walker):
        open_nodes, node = np.unique(node, return_inverse=True)
        parent, first, last, gram = tree.level(first[open_nodes], last[open_nodes], depth)
        if not len(first):
            break
        begin = np.searchsorted(parent, node)
        count = np.searchsorted(parent, node, "right") - begin
        pick = np.repeat(np.arange(len(node)), count)
        child = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + begin[pick]
        walker = walker[pick]
        overlap = overlap[pick] + held[walker, gram[child]]
        passed = rank[line[walker], gram[child]]
        # what the walker and the longest set below still have
        below = np.column_stack([first, last + 1]).ravel()[:-1]
        most, least = np.maximum.reduceat(tree.length, below)[::2], np.minimum.reduceat(tree.size, below)[::2]
        ahead = np.minimum(tree.length[walker] - passed, most[child] - depth - 1)
        keep = overlap + ahead >= smallest_overlap(percent, tree.size[walker], least[child])
        walker, node, overlap = walker[keep], child[keep], overlap[keep]
        depth += 1
        # below a node with a single set nothing is shared any more: compare the rest at once
        alone = first[node] == last[node]
        a, b = walker[alone], first[node[alone]]
        a, b = a[a != b], b[a != b]
        for start in range(0, len(a), at_once):
            x, y = a[start:start + at_once], b[start:start + at_once]
            both = (held[x] & held[y]).sum(axis=1)
            similar = ((both >= smallest_overlap(percent, tree.size[x], tree.size[y]))
                       & ((half[x] != half[y]) | (half[x] < 0)))
            found_a.append(x[similar])
            found_b.append(y[similar])
        walker, node, overlap = walker[~alone], node[~alone], overlap[~alone]
    if not found_a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tree.order[np.concatenate(found_a)], tree.order[np.concatenate(found_b)]


def group_links(sets: list[np.ndarray], half: np.ndarray, percent: int) -> np.ndarray:
    """For each set of a group, the number of the first set it reaches by links."""
    n = len(sets)
    size = np.array([len(s) for s in sets])
    out = np.arange(n)
    if size.sum() > GROUP_NGRAMS and n > 4:
        return linked_in_parts(sets, half, out, percent)
    values, number, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), size)
    # an n-gram that no other set of the group holds is in no overlap; order the others rarest first
    shared = times[number] > 1
    able = np.flatnonzero(np.bincount(owner[shared], minlength=n) >= -(-percent * size // 100))
    if len(able) < 2:
        return out
    place = np.full(n, -1)
    place[able] = np.arange(len(able))
    use = shared & (place[owner] >= 0)
    order = np.lexsort((np.arange(len(values)), times))
    rank = np.empty(len(values), np.int64)
    rank[order] = np.arange(len(values))
    grams, number = np.unique(rank[number[use]], return_inverse=True)
    row = place[owner[use]]
    if len(able) * len(grams) > HELD_BYTES and len(able) > 4:
        return linked_in_parts(sets, half, able, percent)
    held = np.zeros((len(able), len(grams)), bool)
    held[row, number] = True
    size, half = size[able], half[able]

    # most sets of a family of copies are similar to its centre; the tree is needed for the rest only
    centre = int((np.bincount(row, times[order][grams][number], len(able)) / size).argmax())
    both = (held & held[centre]).sum(axis=1)
    near = both >= smallest_overlap(percent, size, size[centre])
    a, b = np.flatnonzero(near), np.full(near.sum(), centre)
    if not near.all():
        # a last number of its own gives each set a leaf, also if its path is part of another's
        held = np.hstack([held, np.eye(len(able), dtype=bool)])
        paths = [np.flatnonzero(h) for h in held]
        more = tree_links(paths, size, held, near, half, percent)
        a, b = np.concatenate([a, more[0]]), np.concatenate([b, more[1]])
    out[able] = able[smallest_reachable(a, b, len(able))]
    return out


def linked_in_parts(sets: list[np.ndarray], half: np.ndarray, able: np.ndarray, percent: int) -> np.ndarray:
    """``group_links`` of a large group, by way of each two quarters of its sets ``able`` to have links."""
    quarters = np.array_split(able, 4)
    a, b = [], []
    for i in range(4):
        for j in range(i):
            part = np.concatenate([quarters[j], quarters[i]])
            a.append(part)
            b.append(part[group_links([sets[k] for k in part], half[part], percent)])
    return smallest_reachable(np.concatenate(a), np.concatenate(b), len(sets))


def similar_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                      percent: int = PERCENT) -> DataFrame:
    """N-grams and component of every document.

    Two documents are linked when the Jaccard similarity of their sets of
    ``words``-word n-grams, A-Z folded, is at least ``percent``.  One row per row
    of ``documents``: ``id_col``, n_shingles (size of the set) and component_id
    (smallest id reachable by links, itself included).  A document without
    words, a null text included, is linked with nothing.
    """
    texts = documents.select(F.col(text_col).cast("string").alias("text"))
    order = global_order(texts, words)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in T.chunks(batch.column("text"), T.LOWER):
                grams, bounds = ngram_sets(chunk, words, order)
                size = np.diff(bounds)
                spare = size + percent * size // -100  # n-grams that a similar document may lack
                ahead = np.where(size > 0, np.minimum(2 * spare + 1, size), 0)
                place = np.arange(len(grams)) - np.repeat(bounds[:-1], size)
                first = place < np.repeat(ahead, size)
                part = batch.slice(chunk.first, len(chunk))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("id"), pa.array(size), *map(pa.array, set_keys(grams, bounds)),
                     _lists(grams[first], np.concatenate([[0], np.cumsum(ahead)]))],
                    names=["row", "id", "size", "key", "key2", "first"])

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                            F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    signed = materialize(rows.mapInArrow(sign, f"row bigint, id {kind}, size bigint, key bigint, key2 bigint, "
                                               "first array<bigint>"), "ngram-signatures", BATCH_ROWS)
    # equal sets are one node from here on
    nodes = materialize(signed.filter("size > 0").groupBy("key", "key2")
                              .agg(F.min("row").alias("node"), F.min("id").alias("smallest")), "ngram-nodes")

    def spare(size: Column) -> Column:
        return size - F.ceil(size * percent / 100)

    # an n-gram, and who holds it; the lowest bit tells whether a similar document must share one up to there
    holder = F.col("row") * 2 + (F.col("place") <= spare(F.col("size"))).cast("bigint")
    firsts = materialize(signed.select("row", "size", "first").join(nodes.select(F.col("node").alias("row")), "row", "left_semi"),
                         "ngram-firsts")
    rows = materialize(signed.select("id", "size", "key", "key2"), "ngram-rows")
    discard(signed)
    held = (firsts.select("row", "size", F.posexplode("first").alias("place", "gram"))
                  .select("gram", holder.alias("holder")))
    parts = []
    for part in range(PARTS):
        own = held.filter(F.pmod("gram", F.lit(PARTS)) == part)
        shared = materialize(own.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1").select("gram"), "ngram-shared")
        parts.append(materialize(own.join(shared, "gram"), "ngram-holders"))
        discard(shared)
    held = reduce(DataFrame.unionByName, parts).withColumn("row", F.shiftright("holder", 1))
    # the smallest similar document needs the fewest n-grams in common
    able = materialize(held.groupBy("row").agg(F.count("*").alias("n")).join(firsts.select("row", "size"), "row")
                           .filter(F.col("n") > spare(F.ceil(F.col("size") * percent / 100))).select("row"), "ngram-able")
    held = held.filter("holder % 2 = 1").join(able, "row", "left_semi").select("row", "gram")
    leaders = held.groupBy("gram").agg(F.min("row").alias("leader"), F.count("*").alias("n")).filter("n > 1").drop("n")
    met = materialize(held.join(leaders, "gram").select("leader", F.col("row").alias("node")).distinct(), "ngram-groups")
    discard(firsts, able, *parts)

    wanted = met.select("node").distinct().join(nodes, "node").select("key", "key2", "node")
    slot = F.pmod(F.col("key"), F.lit(FILTER_BITS))
    bits = (wanted.groupBy((slot / 64).cast("int").alias("at"))
                  .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(key, {FILTER_BITS}) % 64 as int))")).alias("bits")).toPandas())
    sieve = np.zeros(FILTER_BITS // 64, np.int64)
    sieve[bits["at"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in T.chunks(batch.column(0), T.LOWER):
                grams, bounds = ngram_sets(chunk, words, order)
                key, key2 = set_keys(grams, bounds)
                at = key % FILTER_BITS
                use = (sieve[at // 64] >> (at % 64)) & 1 == 1
                once = np.zeros(len(key), bool)
                once[np.unique(key, return_index=True)[1]] = True
                use &= once
                size = np.diff(bounds)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[use]), pa.array(key2[use]),
                     _lists(grams[np.repeat(use, size)], np.concatenate([[0], np.cumsum(size[use])]))],
                    names=["key", "key2", "grams"])

    sets = texts.mapInArrow(whole_sets, "key bigint, key2 bigint, grams array<bigint>")
    sets = materialize(sets.join(wanted, ["key", "key2"]).select("node", "grams").dropDuplicates(["node"]), "ngram-sets", BATCH_ROWS)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "place"):
            if len(group) > 1:
                node = group["node"].to_numpy()
                grams = [x.values.to_numpy().view(np.uint64) for x in group["grams"]]
                low = group_links(grams, group["half"].to_numpy(), percent)
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(node[low])], names=["a", "b"])

    together = (in_blocks(met, ["leader"], "node", BLOCK).select("place", "half", "node").join(sets, "node")
                .repartition("place").sortWithinPartitions("place"))
    links = materialize(together.mapInArrow(link, "a bigint, b bigint").filter("a != b"), "ngram-links", BATCH_ROWS)
    discard(met, sets)
    component = connected_components(links)
    discard(links)
    named = nodes.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = named.join(smallest, "component").select("key", "key2", "component_id")
    return rows.join(named, ["key", "key2"], "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))


def one_of_each(documents: DataFrame, text_col: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``documents`` with one row of each group of linked ones; those without words all stay."""
    rows, key = keyed(documents, text_col)
    groups = similar_documents(rows, key, text_col, words, percent)
    dropped = materialize(groups.filter(F.col(key) != F.col("component_id")).select(key), "ngram-copies")
    touched, untouched = divided(rows, key, dropped)
    return untouched.unionByName(touched.join(dropped, key, "left_anti")).select(documents.columns)


def similar_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by their word triples, with the component of each."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))
