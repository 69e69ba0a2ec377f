"""Toxicity, quality, personal data, archives, sharding, mixing and piece coding over small made-up rows."""

import io
import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from ordermart.llm import archives, mixing, pieces, private_data, quality, sharding, toxicity
from ordermart.llm.storage import stored


def test_machine_learns_insults_and_keeps_columns(spark):
    # Made-up words; "zork" and "blarg" stand for insults.
    rng = random.Random(1)
    words = [f"w{k:c<{2 + k % 5}}".translate({48 + d: 97 + d for d in range(10)}) for k in range(200)]
    rows = [(i, " ".join(rng.choices(words, k=30) + (["Zork", "blarg!"] if i % 5 == 0 else [])), "x", 0.5) for i in range(600)] + [(600, None, "x", None), (601, "", None, 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, terms string, score double")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    kept = toxicity.without_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in range(602) if i == 600 or i == 601 or i % 5}
    assert toxicity.without_toxic(docs, labels.limit(0)).count() == len(rows)


def test_repeats_in_a_text_are_counted_by_word(spark):
    text = "a b c d\n\na b c e\na b c d\n$5 | 7"
    rows = {r["doc_id"]: r for r in quality.measured(spark.createDataFrame([(1, text), (2, None), (3, "a a a a a")], "doc_id long, text string")).collect()}
    assert [rows[1][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [15, 16, 2, 1, 11]
    assert rows[2]["n_words"] == 0 and rows[3]["n_repeat_words"] == 5


def test_unreliable_rule_is_outvoted(spark):
    # Three rules agree on nearly all documents; the fourth votes at random.
    rows = [(1, 1, 1, 1, 400), (1, 1, 1, 0, 400), (0, 0, 0, 1, 100), (0, 0, 0, 0, 100), (1, 1, 0, 1, 10), (0, 0, 1, 0, 5)]
    patterns = spark.createDataFrame(rows, "a int, b int, c int, d int, n long")
    good = {tuple(r)[:4]: r["p"] for r in patterns.withColumn("p", quality.posterior(*quality.learn(patterns, list("abcd")))).collect()}
    assert good[1, 1, 1, 0] > 0.9 and good[0, 0, 0, 1] < 0.1 and good[1, 1, 0, 1] > 0.5


def test_fixed_forms_and_context(spark):
    # Made-up addresses and numbers.
    text = "x.y@mail.example.com 10.0.0.256 1.2.3.4.5 is 4111 1111 1111 1111 or +1 (555) 010-9999, not 4111111111111112 a@b"
    assert [(k, text[a:b]) for k, a, b in private_data.fixed_forms(text)] == [
        ("email", "x.y@mail.example.com"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    rows = [(i, f"please call me {'+1 ' if i else ''}555 010 {i:04d} soon") for i in range(40)] + [(40, None), (41, "")]
    found = {r["doc_id"]: r for r in private_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not found[0]["base"] and [tuple(s) for s in found[0]["spans"]] == [(3, 15, 27)]
    assert len(found) == 42 and not found[40]["spans"]


def test_context_finds_many_unseen_values(spark):
    # Made-up numbers; a third of them lack the country code and stand nowhere else.
    rows = [(i, f"please call me {'+1 ' if i % 3 else ''}555 010 {i:04d} soon") for i in range(90)]
    # Hardly any of these numbers is a phone's.
    rows += [(100 + i, f"your order number {'+1 ' if i < 12 else ''}555 020 {i:04d} left") for i in range(90)]
    found = private_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found if r["spans"]} == {*range(90), *range(100, 112)}


def test_damaged_archive_costs_only_the_damaged_records():
    parts = [archives.record(i, f"http://example.com/{i}", f"<p>page {i}</p>".encode() * 50, None) for i in range(6)]
    parts[2] = parts[2][:40] + bytes([parts[2][40] ^ 255]) + parts[2][41:]
    plain = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    short = plain.replace(b": 5", b": 9")
    data = b"".join(parts[:4]) + b"noise" + plain + short + parts[4] + parts[5][:-20]
    rows = list(archives.salvage(io.BytesIO(data)))
    assert [h["warc-record-id"] if "warc-record-id" in h else p for _, _, h, p, fault in rows if not fault] == [f"<urn:page:{i}>" for i in (0, 1, 3)] + [b"hello", "<urn:page:4>"]
    gaps = [(offset, length) for offset, length, *_, fault in rows if fault]
    assert gaps[0] == (len(parts[0] + parts[1]), len(parts[2])) and len(gaps) == 4
    assert sum(length for _, length, *_ in rows) == len(data)


def test_shards_are_even_and_hold_groups(spark):
    rows = [(i, i // 4 if i < 200 else 1000 + i) for i in range(1003)]
    nodes = spark.createDataFrame(rows, "node long, text_key long")
    placed = {r["node"]: (r["shard"], r["slot"]) for r in sharding.propagate(nodes, sharding.text_links(nodes), shards=7).collect()}
    sizes = Counter(s for s, _ in placed.values())
    assert len(placed) == 1003 and set(sizes.values()) == {143, 144}
    assert all({slot for s, slot in placed.values() if s == k} == set(range(n)) for k, n in sizes.items())
    together = sum(len({placed[i][0] for i in range(g, g + 4)}) == 1 for g in range(0, 200, 4))
    assert together == 50


def test_groups_larger_than_a_shard_fill_whole_shards(spark):
    rows = [(i, 0 if i < 350 else 1 if i < 650 else i) for i in range(1003)]
    nodes = spark.createDataFrame(rows, "node long, text_key long")
    placed = sharding.propagate(nodes, sharding.text_links(nodes, 7), shards=7).collect()
    assert len(placed) == 1003 and set(Counter(r["shard"] for r in placed).values()) == {143, 144}
    for first, end in ((0, 350), (350, 650)):
        # Three shards hold either group, but for a few rows that only fit into gaps elsewhere.
        held = Counter(r["shard"] for r in placed if first <= r["node"] < end)
        assert sum(n for _, n in held.most_common(3)) >= 0.97 * (end - first), held


def test_mix_stays_within_a_block_of_its_targets(spark):
    rows = [(i, "big" if i < 3000 else "mid" if i < 4500 else None) for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    weights = {"big": 0.5, "mid": 0.3, "": 0.2}
    got = mixing.mix(docs, weights, block_rows=10).select("row.*", "slot", "place").orderBy("place").collect()
    assert len({r["place"] for r in got}) == 5000
    slots = dict(sorted({r["slot"]: r["source"] or "" for r in got}.items()))
    seen = Counter()
    for t, (slot, source) in enumerate(slots.items(), start=1):
        if seen[""] == 50:
            break
        seen[source] += 1
        assert slot == t - 1 and all(abs(seen[s] - w * t) < 1 for s, w in weights.items())
    assert mixing.in_mixed_order(docs.limit(0)).count() == 0


def test_uneven_weights_stay_within_a_block_over_many_cycles():
    for weights in ({"a": 1, "b": 1, "c": 1}, {"a": 2**0.5, "b": 3**0.5, "c": 1}, {"a": 0.377, "b": 0.0123, "c": 0.6107}, {"a": 5.0}):
        shares = mixing.whole_shares(weights, mixing.CYCLE)
        cycle = [s for s, _, _ in mixing.cycle_slots(shares)]
        seen, total = Counter(), sum(weights.values())
        for t in range(100_000):
            seen[cycle[t % len(cycle)]] += 1
            assert all(abs(seen[s] - w / total * (t + 1)) < 1.01 for s, w in weights.items()), (t, weights)
    many = {str(i): float(i**3 + 1) for i in range(300)}
    shares = mixing.whole_shares(many, 1000)
    assert min(shares.values()) == 1 and len(mixing.cycle_slots(shares)) == sum(shares.values())


def test_encoded_corpus_keeps_the_mixed_order(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "ab"[i % 5 == 0]) for i in range(2000)], "doc_id long, text string, source string")
    wanted = [r["doc_id"] for r in mixing.mix(docs, mixing.tempered_weights(docs)).orderBy("place").select("row.doc_id").collect()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mixed = stored(corpus_pipeline.source_mix(spark, docs, ""), "mixed")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(mixed.inputFiles()) > 1
    got = {r["place"]: r["doc_id"] for r in corpus_pipeline.piece_ids(spark, mixed, "").select("place", "doc_id").collect()}
    assert [got[k] for k in range(2000)] == wanted


def test_pieces_return_every_text(spark):
    texts = ["Hello  world,\n the ▁ cat \U0001f600", "", None, " ", "\n\n a", "x" * 5000, "é中文\t\r\n ", "café au lait"]
    got = pieces.encoded(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), pieces.read_model()).collect()
    assert all(r["round_trip"] for r in got) and len(got) == len(texts)


def test_segmentation_is_the_best_of_all():
    coder = pieces.PieceCoder(pieces.read_model())
    score = {name: value[1] for name, value in coder.automaton.items()}

    def best(part: str) -> float:
        table = [0.0]
        for end in range(1, len(part) + 1):
            table.append(max(table[a] + score[part[a:end]] for a in range(end) if part[a:end] in score))
        return table[-1]

    for part in ("▁unbelievable", "▁the", "straße", "▁▁international"):
        ids = memoryview(coder.segment(part)).cast("i")
        names = [coder.table[k].decode().replace(" ", "▁") for k in ids]
        assert "".join(names) == part and sum(score[n] for n in names) == best(part)


def test_held_out_rows_follow_the_checksum(spark):
    assert spark.range(50).filter(toxicity.held_out("id")).filter(F.crc32(F.col("id").cast("string")) % 5 != 0).count() == 0
