"""Near-duplicate documents by bottom-k sketches from a single hash function.

One hash function orders all word shingles; the k smallest hashes of a
document's set are its sketch.  The steps:

1. Documents with equal shingle sets form one class, and its smallest doc_id
   speaks for it from then on.
2. Inverted lists hold the documents in which the same ``RUN`` retained values
   follow each other.  Similar sets keep long stretches of their sketches in
   common, unrelated ones don't, so a frequent shingle alone joins nobody.
3. In each list every document is paired with two heads only, the most typical
   and the first member, so the pairs grow with the list and not with its square.
4. Set sizes and the Jaccard estimate from the union sketch drop pairs that
   can't reach the threshold; the full sets decide about the others.
5. An exact join finds all links that are still missing.  The hash range is cut
   into more parts than two linked sets can differ in values, so a few parts
   hold the same values in both.  Most documents share fewer with those that no
   links connect them to and are done.  Among the others, with shingles in order
   of how many of them have each, a set shares one of its rarest few with every
   set that reaches the threshold.  Only pairs that no links connect yet are
   made, so a large group costs no square.  Parity bitmaps bound their
   difference from below, and the full sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.components import component_ids
from ordermart.llm.storage import stored, whole_row
from ordermart.llm.text_hash import LOWER, SpanHasher, mixed, text_chunks, word_bounds

SKETCH = 64
KEYED = 32
RUN = 3
#: Parts that linked sets have in common at least.
EQUAL_PARTS = 5
#: Set sizes beyond any text.
LARGEST = 1 << 40
#: Members of a list that one task pairs with the others at a time.
CELL = 2000
#: Six bytes of a hash.  Rare chance matches only add candidates, and shuffles compress the zeros.
SHORT = (1 << 48) - 1
#: Ids in one bitmap of 32,768 bits.
BITMAP_IDS = 1024


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct word shingles.

    Words are lower-cased (A-Z only) and end at white space.  A text with
    fewer words than a shingle has its whole sequence as the only one; a null
    text or one without words has none.
    """
    weights = [np.uint64(2 * k + 3) ** np.uint64(21) | np.uint64(1) for k in range(words)]
    for _, _, data, offsets in text_chunks(texts):
        data = LOWER[data]
        starts, ends, first = word_bounds(data, offsets)
        hashes = SpanHasher(data)(starts, ends)
        rolled = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
        for k, w in enumerate(weights):
            rolled += hashes[k : k + len(rolled)] * w
        rolled = mixed(rolled).view(np.int64)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= words:
                yield np.unique(rolled[a : b - words + 1])
            elif b > a:
                short = np.uint64(b - a)
                for k in range(a, b):
                    short = mixed(np.array([hashes[k]]) * weights[k - a] + short)[0]
                yield np.array([short]).view(np.int64)
            else:
                yield np.zeros(0, np.int64)


def lists_array(parts: list[np.ndarray]) -> pa.Array:
    """A column of long lists from one array for each row."""
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64)))


def parity(s: np.ndarray) -> bytes:
    """A bitmap of about one bit for each value: whether an odd number of values falls on it."""
    bits = max(64, 1 << (len(s) - 1).bit_length())
    return np.packbits(np.bincount(s >> 20 & (bits - 1), minlength=bits).astype(np.uint8) & 1).tobytes()


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, size of the shingle set, two checksums that name the set, its smallest hashes and its bitmap."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, mixes, kept, bitmaps = [], [], [], [], []
            for s in shingle_sets(batch.column("text"), words):
                sizes.append(len(s))
                sums.append(s.sum())
                mixes.append(set_name(s))
                kept.append(s[:SKETCH])
                bitmaps.append(parity(s) if len(s) else b"")
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(mixes, pa.int64()), lists_array(kept), pa.array(bitmaps, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "sum_a", "sum_b", "sketch", "bitmap"])

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, size long, sum_a long, sum_b long, sketch array<long>, bitmap binary")


def set_name(s: np.ndarray) -> int:
    """A checksum of a set that doesn't follow from the sum of its values."""
    return int(mixed(s.view(np.uint64)).sum().view(np.int64)) if len(s) else 0


class Parts:
    """Cuts sets into parts by hash range so that linked sets have ``EQUAL_PARTS`` equal ones that aren't empty.

    Sets of similar size form a class.  Two linked ones differ in at most
    ``apart`` values, so of more parts than that the others are equal in both.  A
    set whose linked partner may be in the next class is cut as that one's
    sets are, too.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.lows = [1]
        while self.lows[-1] < LARGEST:
            self.lows.append(int(self.lows[-1] * (100 / percent) ** 3) + 1)
        self.cuts: dict[int, tuple[int, np.ndarray, np.ndarray]] = {}

    def cut(self, c: int) -> tuple[int, np.ndarray, np.ndarray]:
        """Of class ``c``: the most values that differ, where each part starts, and a number for each part."""
        if c not in self.cuts:
            least, most = self.lows[c] * self.percent // 100, self.lows[c + 1] - 1
            apart = (100 - self.percent) * 2 * most // (100 + self.percent)
            parts = apart + 1
            for _ in range(3):
                # Parts that are empty in both sets say nothing, so there are more than needed by about their number.
                empty = parts * np.exp(-least / parts)
                parts = apart + EQUAL_PARTS + int(empty + 3 * empty**0.5 + 1)
            starts = np.array([(k << 64) // parts - (1 << 63) for k in range(parts)], np.int64)
            self.cuts[c] = apart, starts, mixed(np.arange(parts, dtype=np.uint64) + (np.uint64(c + 1) << np.uint64(40)))
        return self.cuts[c]

    def keys(self, s: np.ndarray) -> np.ndarray:
        """A hash of each part of the sorted set ``s`` that isn't empty.

        A set with so many empty parts that too few of the equal ones may be
        filled adds each value by itself; so does every linked set like it.
        """
        c = int(np.searchsorted(self.lows, len(s), "right")) - 1
        classes = [c, c + 1] if len(s) * 100 // self.percent >= self.lows[c + 1] else [c]
        sums = np.zeros(len(s) + 1, np.uint64)
        np.cumsum(s.view(np.uint64), out=sums[1:])
        found = []
        for c in classes:
            apart, starts, numbers = self.cut(c)
            if apart:
                at = np.append(np.searchsorted(s, starts), len(s))
                filled = at[1:] > at[:-1]
                found.append(mixed((sums[at[1:]] - sums[at[:-1]])[filled] + numbers[filled]))
                if filled.sum() < apart + EQUAL_PARTS:
                    # Linked sets this small may share fewer values than that.
                    times = EQUAL_PARTS if len(s) <= (EQUAL_PARTS - 1) * 100 // self.percent else 1
                    found += [mixed(s.view(np.uint64) ^ number) for number in numbers[:times]]
        return np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)


def part_keys(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(set, key) for each part of each document's set; equal sets have the same name."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = Parts(percent)
        for batch in batches:
            keys, names, seen = [], [], set()
            for s in shingle_sets(batch.column("text"), words):
                name = set_name(s)
                if len(s) and name not in seen:
                    seen.add(name)
                    keys.append(parts.keys(s) & SHORT)
                    names.append(np.full(len(keys[-1]), name))
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(names)), pa.array(np.concatenate(keys))], ["set", "key"])

    return docs.filter("doc_id is not null").select("text").mapInArrow(cut, "set long, key long")


def shared_parts(parts: DataFrame) -> DataFrame:
    """The rows of ``parts`` whose key different sets have."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last row waits for the next batch, which may go on with its key.
        last, wanted = np.zeros((2, 0), np.int64), False
        for batch in batches:
            rows = np.concatenate([last, [batch.column("key").to_numpy(), batch.column("set").to_numpy()]], axis=1)
            if not rows.shape[1]:
                continue
            rows = rows[:, np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0))]
            same = rows[0, 1:] == rows[0, :-1]
            keep = np.append(wanted, same) | np.append(same, False)
            last, wanted = rows[:, -1:], keep[-1]
            rows = rows[:, :-1][:, keep[:-1]]
            yield pa.RecordBatch.from_arrays([pa.array(rows[0]), pa.array(rows[1])], ["key", "set"])
        if wanted:
            yield pa.RecordBatch.from_arrays([pa.array(last[0]), pa.array(last[1])], ["key", "set"])

    # In order, different sets of a key are neighbours, and so are equal rows; no task holds a key's rows together.
    return parts.repartition("key").sortWithinPartitions("key", "set").mapInArrow(pick, "key long, set long")


def run_keys(sketch: str) -> F.Column:
    """Hashes of each ``RUN`` retained values that follow each other; a shorter sketch makes one key."""
    kept = F.slice(sketch, 1, KEYED)
    runs = F.transform(
        F.arrays_zip(*[F.slice(sketch, 1 + k, F.greatest(F.size(kept) - RUN + 1, F.lit(0))).alias(f"v{k}") for k in range(RUN)]),
        lambda z: F.xxhash64(*[z[f"v{k}"] for k in range(RUN)]),
    )
    return F.when(F.size(kept) >= RUN, runs).otherwise(F.array(F.xxhash64(kept)))


def shared_keys(listed: DataFrame) -> DataFrame:
    """From (doc_id, key): the rows whose key several documents have, with their number ``n``."""
    counts = listed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    return listed.join(counts, "key")


def pairs_with_heads(shared: DataFrame, popular: DataFrame) -> DataFrame:
    """Each document with the two heads of each of its lists, once.

    One head has most in common with all others (``weight`` in ``popular``):
    of many edited copies it is the one nearest to the original, and so
    linked with the most.  The other is the smallest doc_id.
    """
    ranked = shared.join(popular, "doc_id", "left").select("key", "doc_id", F.struct(F.coalesce("weight", F.lit(0)).alias("weight"), (-F.col("doc_id")).alias("least")).alias("rank"))
    heads = ranked.groupBy("key").agg(F.max("rank").alias("typical"), F.min("doc_id").alias("first"))
    heads = heads.select("key", F.array_distinct(F.array(-F.col("typical.least"), "first")).alias("heads"))
    return ranked.join(heads, "key").select("doc_id", F.explode("heads").alias("head")).filter("doc_id != head").distinct()


def both_ids(pairs: DataFrame) -> DataFrame:
    """The doc_id of both sides of ``pairs``."""
    return pairs.select("doc_id").union(pairs.select("head"))


def likely_in(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose doc_id is in ``wanted`` and at most about one in thirty of the others.

    Every task gets the wanted ids as bitmaps of their hashes, four bytes for
    each id, so a join that follows moves few rows that it doesn't need.
    """
    bits = (1 + wanted.count() // BITMAP_IDS) << 15
    place = F.pmod(F.xxhash64("doc_id"), F.lit(bits)) + 1
    number, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmaps = wanted.groupBy(number.alias("number")).agg(F.bitmap_construct_agg(bit).alias("ids"))
    byte = F.conv(F.hex(F.substring("ids", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(bitmaps), number == F.col("number")).filter(F.getbit(byte, bit.bitwiseAND(F.lit(7)).cast("int")) == 1)
    return found.select(*rows.columns)


def judged(pairs: DataFrame, sketched: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs that may reach the threshold by set sizes and union sketches.

    The estimate from k values strays from the truth by sqrt(J (1 - J) / k);
    only pairs more than five such steps below the threshold are ruled out.
    """
    level = percent / 100
    floor = level - 5 * (level * (1 - level) / SKETCH) ** 0.5
    sketched = likely_in(sketched, both_ids(pairs)).dropDuplicates(["doc_id", "sum_b"])
    one = sketched.select("doc_id", F.col("size").alias("size_a"), F.col("sketch").alias("sketch_a"))
    two = sketched.select(F.col("doc_id").alias("head"), F.col("size").alias("size_b"), F.col("sketch").alias("sketch_b"))
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    shared = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    near = (100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")) & (shared >= floor * F.size(union))
    return pairs.join(one, "doc_id").join(two, "head").filter(near).select("doc_id", "head").distinct()


def undecided(shared: DataFrame, classes: DataFrame, heads: DataFrame) -> DataFrame:
    """The documents that have enough equal parts with others that no links connect them to.

    Returns doc_id, size, component and its number of members.
    """
    sized = heads.join(heads.groupBy("component").agg(F.count("*").alias("members")), "component").withColumnRenamed("node", "doc_id")
    named = classes.select("doc_id", "size", F.col("sum_b").alias("set")).join(sized, "doc_id", "left")
    named = named.select("set", "doc_id", "size", F.coalesce("component", "doc_id").alias("component"), F.coalesce("members", F.lit(1)).alias("members"))
    rows = stored(shared.join(named, "set").drop("set"), "equal-parts")
    several = rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high").select("key")
    counts = rows.join(several, "key", "left_semi").groupBy("doc_id", "size", "component", "members").count()
    return counts.filter(F.col("count") >= EQUAL_PARTS).drop("count")


def rarest_shingles(sets: DataFrame, sized: DataFrame, percent: int) -> DataFrame:
    """For each document the shingles of which linked ones share at least one: all but ``percent`` of its set and one more.

    Rare ones come first, and those of a single document, which link nobody,
    are left out.  ``rest`` counts the values from that one on.
    """
    # A window counts and keeps the rows in one shuffle; a shingle in very many documents spills to disk.
    each = sets.select("doc_id", F.explode("hashes").alias("key")).withColumn("key", F.col("key").bitwiseAND(F.lit(SHORT))).withColumn("n", F.count("*").over(Window.partitionBy("key")))
    # One number holds both, the count (up to two bytes) above the hash, and sorts as they would.
    ranked = F.shiftleft(F.least("n", F.lit(32767)), 48) + F.col("key")
    lists = each.filter("n > 1").groupBy("doc_id").agg(F.sort_array(F.collect_list(ranked)).alias("common"))
    rows = lists.join(sized, "doc_id").withColumn("alone", F.col("size") - F.size("common"))
    first = F.col("size") - F.ceil(F.lit(percent) * F.col("size") / 100) + 1
    rows = rows.withColumn("common", F.slice("common", F.lit(1), F.greatest(first - F.col("alone"), F.lit(0)).cast("int")))
    rows = rows.select("doc_id", "size", "component", "members", "alone", F.posexplode("common").alias("pos", "shingle"))
    return rows.select("doc_id", "size", "component", "members", F.col("shingle").bitwiseAND(F.lit(SHORT)).alias("key"), (F.col("size") - F.col("alone") - F.col("pos")).alias("rest"))


def unconnected_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """All pairs (doc_id, head) that may reach the threshold and that no links connect.

    In each list of documents with the same rare shingle, the members of its
    largest component are paired with the others only.
    """
    lists = rows.groupBy("key").agg(F.count("*").alias("n"), F.max(F.struct("members", "component")).alias("main"), F.min("component").alias("low"), F.max("component").alias("high"))
    lists = lists.filter("low != high").select("key", F.ceil(F.col("n") / CELL).alias("cells"), F.col("main.component").alias("main"))
    rows = stored(rows.join(lists, "key").drop("members"), "open-lists")
    one = rows.filter("component != main").withColumn("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cells") - 1))).drop("cells")
    two = rows.select("key", F.pmod(F.xxhash64("doc_id"), "cells").alias("cell"), *[F.col(c).alias(f"{c}_b") for c in ("doc_id", "size", "component", "rest")])
    # No more values can be shared than the shorter rest behind a common one has.
    enough = F.least("rest", "rest_b") * (100 + percent) >= percent * (F.col("size") + F.col("size_b"))
    once = (F.col("component_b") == F.col("main")) | (F.col("doc_id") < F.col("doc_id_b"))
    both = one.join(two, ["key", "cell"]).filter(enough & once & (F.col("component") != F.col("component_b")))
    return both.select("doc_id", F.col("doc_id_b").alias("head")).distinct()


def within_bounds(pairs: DataFrame, sketched: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose bitmaps differ in more bits than their sets may in values; none that reaches the threshold is lost."""
    sketched = likely_in(sketched, both_ids(pairs)).dropDuplicates(["doc_id", "sum_b"])
    one = sketched.select("doc_id", "size", "bitmap")
    two = sketched.select(F.col("doc_id").alias("head"), F.col("size").alias("size_b"), F.col("bitmap").alias("bitmap_b"))

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for n, a, b in zip(batch.column("total").to_pylist(), batch.column("bitmap").to_pylist(), batch.column("bitmap_b").to_pylist()):
                small, large = sorted((a, b), key=len)
                bits, apart, rest = 8 * len(small), int.from_bytes(small), int.from_bytes(large)
                while rest:
                    apart ^= rest & ((1 << bits) - 1)
                    rest >>= bits
                near.append((100 + percent) * apart.bit_count() <= (100 - percent) * n)
            yield batch.select(["doc_id", "head"]).filter(pa.array(near, pa.bool_()))

    both = pairs.join(one, "doc_id").join(two, "head").select("doc_id", "head", (F.col("size") + F.col("size_b")).alias("total"), "bitmap", "bitmap_b")
    return both.mapInArrow(bound, "doc_id long, head long").distinct()


def with_sets(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, hashes) of ``docs``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists_array(list(shingle_sets(batch.column("text"), words)))], ["doc_id", "hashes"])

    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, hashes array<long>")


def texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The stored (doc_id, text) of the documents whose doc_id is in ``wanted``."""
    # The join has brought equal doc_ids together, so keeping one of them shuffles nothing.  Spark would move
    # a semi-join before the bitmaps, and with it all texts.
    rows = likely_in(docs.select("doc_id", "text"), wanted).join(wanted.select("doc_id").distinct(), "doc_id").dropDuplicates(["doc_id"])
    return stored(rows, "texts")


def linked(texts: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The edges (a, b) among ``pairs`` whose full sets reach the threshold.

    Texts are shorter than the hashes of their shingles, so they are what moves.
    """
    # Texts that head no pair stay where they are.
    heads = texts.withColumnsRenamed({"doc_id": "head", "text": "head_text"}).join(pairs.select("head").distinct(), "head", "left_semi")
    both = pairs.join(texts, "doc_id").join(heads, "head")

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # One head meets many documents; its set is made once for them.
            _, first, which = np.unique(batch.column("head").to_numpy(), return_index=True, return_inverse=True)
            head_sets = list(shingle_sets(batch.column("head_text").take(pa.array(first)), words))
            near = []
            for a, k in zip(shingle_sets(batch.column("text"), words), which.tolist()):
                b = head_sets[k]
                shared = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
                near.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("head")], ["a", "b"]).filter(pa.array(near, pa.bool_()))

    return stored(both.select("doc_id", "head", "text", "head_text").mapInArrow(decide, "a long, b long"), "found-links")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each row of ``docs``.

    Documents are linked when their sets of ``words``-word shingles share at
    least ``percent`` of their union; component_id is the smallest doc_id
    that links lead to, and that document is kept.  A null or blank text is linked with
    nothing and kept.  Rows with a null doc_id are kept, never linked, and
    have no component.  doc_id names a document: of several texts under one
    id, any link counts for all.
    """
    sketched = stored(sketches(docs, words), "sketches")
    named = sketched.filter("size > 0 and doc_id is not null")
    classes = stored(named.groupBy("size", "sum_a", "sum_b").agg(F.min("doc_id").alias("doc_id")), "set-classes")
    # Of sets smaller than this, no two different ones reach the threshold.
    large = F.col("size") * (100 - percent) * 1.0 >= percent - (100 - percent)
    able = classes.filter(large)
    runs = shared_parts(named.filter(large).select(F.col("sum_b").alias("set"), F.explode(run_keys("sketch")).alias("key")))
    listed = stored(runs.join(able.select("doc_id", F.col("sum_b").alias("set")), "set").select("doc_id", "key"), "runs")
    shared = stored(shared_keys(listed), "shared-keys")
    popular = stored(shared.groupBy("doc_id").agg(F.sum("n").alias("weight")), "popular")
    pairs = stored(judged(stored(pairs_with_heads(shared, popular), "candidates"), named, percent), "pairs")
    links = linked(texts_of(docs, both_ids(pairs)), pairs, words, percent)
    heads = stored(component_ids(links), "components")
    open_docs = stored(undecided(shared_parts(part_keys(docs, words, percent)), able, heads), "undecided")
    texts = texts_of(docs, open_docs)
    rows = stored(rarest_shingles(with_sets(texts, words), open_docs, percent), "rare-shingles")
    rest = stored(within_bounds(stored(unconnected_pairs(rows, percent), "candidates"), named, percent), "pairs")
    more = linked(texts, rest, words, percent)
    if not more.isEmpty():
        heads = stored(component_ids(links.union(more)), "components")
    members = classes.select("size", "sum_a", "sum_b", F.col("doc_id").alias("node")).join(heads, "node", "left")
    members = members.select("size", "sum_a", "sum_b", F.coalesce("component", "node").alias("component_id"))
    found = sketched.select("doc_id", "size", "sum_a", "sum_b").join(members, ["size", "sum_a", "sum_b"], "left")
    component = F.when(F.col("size") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component_id"))).otherwise(F.col("doc_id"))
    found = found.select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the group of near copies it belongs to: three-word shingles, 85 % in common."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=3, percent=85)


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, without the near copies of documents that stay."""
    gone = near_duplicates(docs).filter("not kept").select(F.col("doc_id").alias("gone"))
    rows = docs.select(whole_row(docs), "doc_id")
    return rows.join(gone, rows["doc_id"] == gone["gone"], "left_anti").select("row.*")
