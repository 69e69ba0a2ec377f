"""Exact copies, near copies and repeated passages against brute force over small made-up texts."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.llm import exact_dedup, near_dedup, repeats
from ordermart.llm.storage import new_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts() -> list[tuple[int | None, str | None]]:
    """Unrelated texts, near copies, copies, shared passages, and odd ones."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 8))) for _ in range(400)]
    rows = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    base = rng.choices(words, k=150)
    for _ in range(40):
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        rows.append(" ".join(copy))
    rows += [rows[3], rows[3].upper(), rows[5].replace(" ", "\n\t"), rows[7] + " " + rows[8], "", None, "   ", "a", "A", "a" * 300, "ab" * 200, "ab" * 90 + "x"]
    return list(enumerate(rows, start=10))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", 1) for i, t in texts()]
    # Column names that the operators use themselves must do no harm.
    return spark.createDataFrame(rows, "doc_id long, text string, row string, digest int").repartition(5)


def test_equal_texts_share_the_smallest_id(spark, docs):
    groups: dict[str, list[int]] = {}
    for i, t in texts():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    expected = {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    found = exact_dedup.resolve(docs, exact_dedup.new_index(spark)).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found} == expected


def test_index_remembers_earlier_batches(spark):
    path = new_folder(spark, "index")

    def day(rows):
        return spark.createDataFrame(rows, "doc_id long, text string")

    exact_dedup.resolve(day([(5, "one"), (6, "two")]), exact_dedup.DigestIndex(spark, path, 4)).count()
    later = exact_dedup.resolve(day([(1, "one"), (2, "three"), (None, "four")]), exact_dedup.DigestIndex(spark, path, 4))
    assert {(r["doc_id"], r["keep_id"], r["kept"]) for r in later.collect()} == {(1, 5, False), (2, 2, True), (None, None, True)}
    assert exact_dedup.DigestIndex(spark, path, 4).entries().count() == 4


def test_dropping_copies_keeps_columns_and_one_of_repeated_rows(spark, docs):
    kept = exact_dedup.drop_copies(docs.union(docs), exact_dedup.new_index(spark))
    assert kept.columns == docs.columns
    assert kept.count() == len({re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in texts()})


def brute_components(rows: list[tuple[int, str | None]], words: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, t in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if a < b and both and label[a] != label[b] and 100 * both >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_near_copies_match_all_pairs(docs):
    found = near_dedup.near_duplicates(docs, words=3, percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == brute_components(texts(), 3, 85)


def test_copies_of_copies_stay_linked(spark):
    # Made-up texts; each copy is an edited version of a random earlier one, so many are far from all others but one.
    rng = random.Random(8)
    rows = []
    for _ in range(12):
        family = [[f"w{rng.randrange(5000)}" for _ in range(90)]]
        while len(family) < 30:
            copy = list(rng.choice(family))
            for _ in range(rng.randint(1, 3)):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(5000)}"
            family.append(copy)
        rows += [" ".join(t) for t in family]
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == brute_components(rows, 3, 85)


def test_short_texts_without_their_first_or_last_word_are_linked(spark):
    # Made-up words.  Four of five shingles in common are exactly the threshold.
    texts = [[f"t{k}w{j}" for j in range(9)] for k in range(40)]
    rows = [(3 * k + part, " ".join(t)) for k, whole in enumerate(texts) for part, t in enumerate((whole, whole[1:], whole[:-1]))]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - i % 3 for i, _ in rows}


def test_linked_sets_have_equal_parts():
    rng = np.random.default_rng(5)
    for percent in (50, 80, 85, 95):
        parts = near_dedup.Parts(percent)
        for _ in range(600):
            union = np.unique(rng.integers(-(2**63), 2**63, rng.integers(2, 300)))
            apart = rng.permutation(len(union))[: (100 - percent) * len(union) // 100]
            left = rng.random(len(apart)) < rng.choice([0, 0.5, 1])
            one, two = np.delete(union, apart[left]), np.delete(union, apart[~left])
            if len(apart):
                assert len(np.intersect1d(parts.keys(one), parts.keys(two))) >= near_dedup.EQUAL_PARTS, (percent, len(one), len(two))


def test_few_unwanted_rows_pass_before_a_join_and_none_moves(spark):
    rows = spark.range(0, 60000, 1, 4).select((F.col("id") * 7 - 9000).alias("doc_id"), F.lit("text").alias("text"))
    wanted = rows.filter("doc_id % 10 = 0").select("doc_id")
    found = near_dedup.likely_in(rows, wanted.union(wanted))
    assert found.columns == rows.columns
    assert wanted.join(found, "doc_id", "left_anti").isEmpty()
    assert found.count() < wanted.count() + 0.05 * rows.count()
    # The rows stay in the tasks that read them.
    assert found.select(F.spark_partition_id()).distinct().count() == 4


def test_parts_of_different_sets_are_found_once(spark):
    rng = random.Random(6)
    rows = [(rng.randrange(900), rng.randrange(4)) for _ in range(1500)] + [(1000, k % 50) for k in range(400)]
    sets: dict[int, set[int]] = {}
    for key, name in rows:
        sets.setdefault(key, set()).add(name)
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        found = near_dedup.shared_parts(spark.createDataFrame([(name, key) for key, name in rows], "set long, key long")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert sorted((r["key"], r["set"]) for r in found) == sorted((key, name) for key, names in sets.items() if len(names) > 1 for name in names)


def test_repeated_passages_match_brute_force(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    first: dict[bytes, int] = {}
    data = {i: (t or "").encode() for i, t in texts()}
    for i, t in data.items():
        for p in range(len(t) - 49):
            first.setdefault(t[p : p + 50], i)
    found = {r["doc_id"]: r for r in repeats.document_repeats(spark, str(tmp_path)).collect()}
    for i, t in data.items():
        gone = {q for p in range(len(t) - 49) if first[t[p : p + 50]] < i for q in range(p, p + 50)}
        rest = bytes(c for p, c in enumerate(t) if p not in gone)
        spans = sum(p - 1 not in gone for p in gone)
        r = found[i]
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) == (len(t), len(gone), spans, hashlib.sha256(rest).hexdigest()), i


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert exact_dedup.drop_copies(none, exact_dedup.new_index(spark)).count() == 0
    assert near_dedup.one_of_each_group(none).count() == 0
    assert repeats.repeated_passages(none).count() == 0
