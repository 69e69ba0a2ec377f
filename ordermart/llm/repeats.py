"""Find and remove passages that an earlier document already has, to the byte.

The method is prefix-free parsing, made for highly repetitive text.  A rolling
hash triggers phrase boundaries, so equal passages fall into equal phrases
wherever they stand.  The dictionary holds each distinct phrase once with its
first document, and the parse tells which phrases a document is made of.  Only
what the dictionary can't settle needs the order of suffixes: phrases that
share a trigger but differ elsewhere.  Their suffixes, cut to the match
length, are brought into order, and equal neighbours are the repeats.

Here a trigger is the smallest rolling hash of ``LENGTH - ROLL + 1``
consecutive ones.  Every string of ``LENGTH`` bytes thus contains exactly one
trigger that depends on nothing else, and a phrase consists of the strings
with the same trigger.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.near_dedup import lists_array
from ordermart.llm.storage import stored
from ordermart.llm.text_hash import BYTE_CODES, MULTIPLIER, SpanHasher, mixed, text_chunks

LENGTH = 50
ROLL = 20
#: Buckets of the dictionary for each shuffle partition; a task holds one bucket at a time.
BUCKETS = 4
PHRASES_AT_ONCE = 1 << 19
CHUNK = 1 << 18
LOW = np.uint64(0xFFFFFFFF)
BUCKETED = "bucket int, settled boolean, keys array<int>, hashes array<long>, docs array<long>, places array<long>"
MARKED = "doc_id long, place long"


def packed(start: np.ndarray, count: np.ndarray, open_: np.ndarray | int = 0) -> np.ndarray:
    """One long for ``count`` (up to 127) strings from ``start`` on; the lowest bit says that they are still to be settled."""
    return (start.astype(np.int64) << 8) | (count.astype(np.int64) << 1) | open_


def rolled(data: np.ndarray) -> np.ndarray:
    """Hash of the ``ROLL`` bytes from each position on, by doubling the hashed length."""
    factor, have = pow(MULTIPLIER, 1, 1 << 64), {1: BYTE_CODES[data]}
    size = 1
    while size * 2 <= ROLL:
        h = have[size]
        have[size * 2] = h[: len(h) - size] * np.uint64(factor) + h[size:]
        factor, size = factor * factor % (1 << 64), size * 2
    total, length = have[size], size
    for part in sorted(have, reverse=True):
        while length + part <= ROLL:
            tail = have[part][length:]
            total = total[: len(tail)] * np.uint64(pow(MULTIPLIER, part, 1 << 64)) + tail[: len(total)]
            length += part
    return mixed(total)


def phrases(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into phrases: first start, number of starts, text number, and hash of the trigger."""
    reach = LENGTH - ROLL + 1
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none.view(np.uint64)
    hashes = rolled(data)
    # The smallest hash of each stretch, with its place: the leftmost one wins a tie.
    least, width = (hashes & ~LOW) | np.arange(len(hashes), dtype=np.uint64), 1
    while width * 2 <= reach:
        least = np.minimum(least[: len(least) - width], least[width:])
        width *= 2
    if reach > width:
        least = np.minimum(least[: len(least) - (reach - width)], least[reach - width :])
    trigger = (least & LOW).astype(np.int64)
    whole = np.zeros(len(trigger) + 1, np.int8)
    long = np.diff(offsets) >= LENGTH
    whole[offsets[:-1][long]] += 1
    whole[offsets[1:][long] - LENGTH + 1] -= 1
    inside = np.cumsum(whole[:-1]) > 0
    edge = np.ones(len(trigger), bool)
    edge[1:] = (trigger[1:] != trigger[:-1]) | ~inside[:-1]
    edge[offsets[:-1][long]] = True
    first = np.flatnonzero(edge & inside)
    # A phrase ends before the next one or before the first start that its text has no room for.
    text = np.searchsorted(offsets, first, "right") - 1
    limit = offsets[text + 1] - LENGTH + 1
    following = np.append(first[1:], len(data))
    return first, np.minimum(following, limit) - first, text, mixed(hashes[trigger[first]])


def bucketed(bucket: np.ndarray, settled: bool, keys: np.ndarray, hashes: np.ndarray, docs: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket, with the columns as arrays."""
    order = np.argsort(bucket, kind="stable")
    names, starts = np.unique(bucket[order], return_index=True)
    ends = pa.array(np.append(starts, len(order)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(ends, pa.array(c[order])) if len(c) else lists_array([c] * len(names)) for c in (hashes, docs, places)]
    small = pa.ListArray.from_arrays(ends, pa.array(keys[order])) if len(keys) else lists_array([np.zeros(0, np.int64)] * len(names)).cast(pa.list_(pa.int32()))
    columns = [pa.array(names.astype(np.int32)), pa.array(np.full(len(names), settled)), small, *lists]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "settled", "keys", "hashes", "docs", "places"])


def runs(*columns: np.ndarray) -> np.ndarray:
    """For sorted columns: where a combination of values begins."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def first_docs(docs: np.ndarray, new: np.ndarray) -> np.ndarray:
    """The first document of the run that each row belongs to."""
    return docs[np.flatnonzero(new)][np.cumsum(new) - 1]


def parse(docs: DataFrame, buckets: int) -> DataFrame:
    """Phrases of all texts, gathered by trigger into ``buckets``.

    Of phrases that several documents of one task share, only the first
    document's go on; the others are settled at once, so a passage in a third
    of all documents reaches its bucket once for each task.
    """
    none = np.zeros(0, np.int64)

    def flush(parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        hashes, keys, owner, places = (np.concatenate(c) for c in zip(*parts))
        order = np.lexsort((owner, hashes))
        hashes, keys, owner, places = hashes[order], keys[order], owner[order], places[order]
        if not len(hashes):
            return
        later = owner > first_docs(owner, runs(hashes))
        if later.any():
            yield bucketed(np.arange(later.sum()) // 1024 % buckets, True, none, none, owner[later], places[later])
        stay = ~later
        yield bucketed(((keys[stay] >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64), False, (keys[stay] & LOW).astype(np.uint32).view(np.int32), hashes[stay], owner[stay], places[stay])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for row, _, data, offsets in text_chunks(batch.column("text"), CHUNK):
                first, count, text, keys = phrases(data, offsets)
                hashes = SpanHasher(data)(first, first + count + LENGTH - 1).view(np.int64)
                parts.append((hashes, keys, ids[row + text], packed(first - offsets[text], count)))
                size += len(first)
                if size >= PHRASES_AT_ONCE:
                    yield from flush(parts)
                    parts, size = [], 0
        if parts:
            yield from flush(parts)

    return docs.mapInArrow(cut, BUCKETED)


def flat(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).combine_chunks().flatten().to_numpy() if table.num_rows else np.zeros(0, np.int64)


def marks(docs: np.ndarray, places: np.ndarray) -> pa.Table:
    return pa.table({"doc_id": pa.array(docs, pa.int64()), "place": pa.array(places, pa.int64())})


def settle_phrases(table: pa.Table) -> pa.Table:
    """In one bucket of the dictionary: mark phrases that an earlier document has, and those that need their suffixes compared."""
    done, todo = table.filter(table["settled"]), table.filter(pa.compute.invert(table["settled"]))
    keys, hashes, docs, places = (flat(todo, c) for c in ("keys", "hashes", "docs", "places"))
    order = np.lexsort((docs, hashes, keys))
    keys, hashes, docs, places = keys[order], hashes[order], docs[order], places[order]
    whole = open_ = np.zeros(0, bool)
    if len(keys):
        by_key, by_phrase = runs(keys), runs(keys, hashes)
        whole = docs > first_docs(docs, by_phrase)
        key = np.cumsum(by_key) - 1
        starts = np.flatnonzero(by_key)
        several = (np.add.reduceat(by_phrase.astype(np.int64), starts) > 1) & (np.minimum.reduceat(docs, starts) < np.maximum.reduceat(docs, starts))
        open_ = ~whole & several[key]
    return marks(np.concatenate([flat(done, "docs"), docs[whole], docs[open_]]), np.concatenate([flat(done, "places"), places[whole], places[open_] | 1]))


def suffixes(rows: DataFrame, buckets: int) -> DataFrame:
    """All strings of the open phrases, cut to the match length and gathered like their phrases."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            wanted = batch.column("open")
            bounds, starts = wanted.offsets.to_numpy(), wanted.values.to_numpy() >> 8
            for row, end, data, offsets in text_chunks(batch.column("text"), CHUNK):
                a, b = bounds[row], bounds[end]
                at = starts[a:b] + np.repeat(offsets[:-1], np.diff(bounds[row : end + 1]))
                first, count, text, keys = phrases(data, offsets)
                chosen = np.isin(first, at)
                first, count, text, keys = first[chosen], count[chosen], text[chosen], keys[chosen]
                if not len(first):
                    continue
                which = np.repeat(np.arange(len(first)), count)
                start = first[which] + np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
                hashes = SpanHasher(data)(start, start + LENGTH).view(np.int64)
                bucket = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)[which]
                yield bucketed(bucket, False, np.zeros(0, np.int32), hashes, ids[row + text][which], start - offsets[text][which])

    return rows.mapInArrow(cut, BUCKETED)


def settle_suffixes(table: pa.Table) -> pa.Table:
    """Order the strings of one bucket and mark those that an earlier document has; neighbouring starts make one mark."""
    hashes, docs, starts = (flat(table, c) for c in ("hashes", "docs", "places"))
    order = np.lexsort((docs, hashes))
    hashes, docs, starts = hashes[order], docs[order], starts[order]
    later = docs > first_docs(docs, runs(hashes))
    docs, starts = docs[later], starts[later]
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order]
    if not len(docs):
        return marks(docs, starts)
    # A new mark begins where starts don't follow each other, and every 64 starts.
    new = runs(docs, starts - np.arange(len(starts)))
    begin = np.flatnonzero(new)[np.cumsum(new) - 1]
    new |= (np.arange(len(starts)) - begin) % 64 == 0
    begin = np.flatnonzero(new)
    return marks(docs[begin], packed(starts[begin], np.diff(np.append(begin, len(starts)))))


def covered(n: int, places: np.ndarray) -> np.ndarray:
    """Which of ``n`` bytes the marked strings cover."""
    start, count = places >> 8, (places >> 1) & 127
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, np.minimum(start, n), 1)
    np.add.at(steps, np.minimum(start + count + LENGTH - 1, n), -1)
    return np.cumsum(steps[:-1]) > 0


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Return doc_id, text and ``places``: the strings of ``LENGTH`` bytes that also start in a document with a smaller doc_id.

    ``covered`` turns places into bytes.  Nulls and texts shorter than the match length have no
    places, nor have documents with a null doc_id.  A repeated doc_id must
    repeat its text.  Matches are decided on 64-bit hashes within a trigger's bucket.
    """
    buckets = BUCKETS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = docs.filter("doc_id is not null").select("doc_id", "text")
    found = parse(named, buckets).groupBy("bucket").applyInArrow(settle_phrases, MARKED)
    found = stored(found.groupBy("doc_id").agg(F.collect_list("place").alias("places")), "phrase-marks")
    opened = found.select("doc_id", F.filter("places", lambda p: p % 2 == 1).alias("open")).filter(F.size("open") > 0)
    # Both joins below read one shuffle of the texts.
    more = suffixes(named.join(opened, "doc_id"), buckets).groupBy("bucket").applyInArrow(settle_suffixes, MARKED)
    settled = found.select("doc_id", F.explode(F.filter("places", lambda p: p % 2 == 0)).alias("place"))
    places = settled.union(more).groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    nameless = docs.filter("doc_id is null").select("doc_id", "text", F.lit(None).cast("array<long>").alias("places"))
    return named.join(places, "doc_id", "left").union(nameless)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the passages of 50 bytes or more that an earlier one has."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(batch.column("text"), batch.column("places")):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                if places.is_valid and len(data):
                    gone = covered(len(data), places.values.to_numpy())
                    rows.append((len(data), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(data[~gone]).hexdigest()))
                else:
                    rows.append((len(data), 0, 0, hashlib.sha256(data).hexdigest()))
            columns = [pa.array(c) for c in zip(*rows)] if rows else [pa.array([], k) for k in (pa.int64(), pa.int64(), pa.int64(), pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    rows = repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return rows.mapInArrow(summarise, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
