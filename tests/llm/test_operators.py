"""The corpus operators on small tables with odd rows, against plain Python versions."""

from __future__ import annotations

import gzip
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from backlog.llm import (
    benchmark_overlap,
    cross_entropy,
    curriculum,
    host_quality,
    line_duplicates,
    near_duplicates,
    placement,
    secret_spans,
    toxicity,
    warc,
)

DOCS = "doc_id long, text string, source string, words string, row long, slot string"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, repeated rows and ids, nulls, blanks and extra columns; all texts are made up."""
    base = words(1, 60)
    texts = [base, base, base.replace(base.split()[9], "changed"), words(2, 60), None, "", " \n\t", "three short words",
             "Three  SHORT words", words(3, 12) + "\n" + words(3, 12), (words(4, 8) + " ") * 5, words(5, 30_000)]
    rows = [(i, t, f"s{i % 3}" if i % 4 else None) for i, t in enumerate(texts)]
    rows += [rows[3], (3, words(6, 40), "s1"), (None, base, "s1"), (None, None, None)]
    return spark.createDataFrame([(*r, "w", 1, "x") for r in rows], DOCS).cache()


def small(docs):
    return [r.asDict() for r in docs.collect()]


def test_near_duplicates_match_all_pairs(docs):
    rows, found = near_duplicates.grouped(docs)
    got = {(r.doc.doc_id, r.doc.text): (r.n_shingles, r.component_id) for r in rows.join(found, "row").collect()}

    def shingles(text):
        w = re.split(r"[\x20\x09-\x0D]+", (text or "").lower().strip(" \t\n\r\v\f"))
        w = [x for x in w if x]
        return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()

    nodes = list(got)
    sets = [shingles(t) for _, t in nodes]
    root = list(range(len(nodes)))
    for _ in nodes:
        for i, j in itertools.combinations(range(len(nodes)), 2):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                root[i] = root[j] = min(root[i], root[j])
    for i, node in enumerate(nodes):
        ids = [nodes[j][0] for j in range(len(nodes)) if root[j] == root[i] and nodes[j][0] is not None]
        assert got[node] == (len(sets[i]), min(ids, default=None)), node
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.where("text like '%changed%'").count() == 0


def test_crowded_groups_are_joined_across_parts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CROWDED", 8)
    monkeypatch.setattr(near_duplicates, "ANCHORS", 4)
    base = words(7, 100).split()
    rows = [(i, " ".join(base[:i] + [f"new{i}"] + base[i + 1:])) for i in range(40)]
    _, found = near_duplicates.grouped(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_pages_of_one_template_are_compared_in_bounded_tasks(spark, monkeypatch):
    """Made-up pages share half of their words; five copies of each tenth page differ in one word."""
    monkeypatch.setattr(near_duplicates, "CROWDED", 20)
    monkeypatch.setattr(near_duplicates, "ANCHORS", 2)
    template, pages = words(7, 60), []
    for i in range(120):
        own = words(100 + i, 60).split()
        copies = range(5) if i % 10 == 0 else range(1)
        pages += [(i, template + " " + " ".join(own[:30 + k] + [f"copy{k}"] + own[31 + k:])) for k in copies]
    texts = spark.createDataFrame([(n, t.encode()) for n, (_, t) in enumerate(pages)], "node long, text binary").cache()
    most, dealt = [], near_duplicates._in_regions

    def measured(df, keys):
        most.append(df.groupBy(*keys).count().agg(F.max("count")).first()[0])
        return dealt(df, keys)

    monkeypatch.setattr(near_duplicates, "_in_regions", measured)
    links = near_duplicates.exact_links(texts.select("node", F.lit(0).cast("long").alias("root")), texts)
    root = {r.node: r.root for r in near_duplicates.connected(links).collect()}
    assert max(most) <= 2 * 20
    for a, b in itertools.combinations(range(len(pages)), 2):
        assert (root.get(a, a) == root.get(b, b)) == (pages[a][0] == pages[b][0]), (a, b)


def test_a_crowded_region_keeps_all_its_links(spark, monkeypatch):
    """Rows that share only the first three values of one order stay together, however many there are."""
    monkeypatch.setattr(near_duplicates, "CROWDED", 20)
    draw = random.Random(3)
    rows = [(i, [1, 2, 3] + [draw.getrandbits(31) for _ in range(near_duplicates.HASHES - 3)],
             bytes(near_duplicates.HASHES)) for i in range(60)]
    links = near_duplicates.forest_links(spark.createDataFrame(rows, "node long, hashes array<int>, low binary"))
    found = near_duplicates.connected(links).collect()
    assert len(found) == 60 and len({r.root for r in found}) == 1


def test_quality_measures(docs):
    measures = host_quality.measured(docs, ["doc_id", "text"]).collect()
    for r in measures:
        w = re.findall(r"[^\x20\x09-\x0D]+", r.doc.text or "")
        runs = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        again = {k for i, x in enumerate(runs) if runs.count(x) > 1 for k in range(i, i + 8)} if len(w) < 1000 else ()
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(again))
    kept = host_quality.good_documents(docs)
    assert kept.columns == docs.columns
    assert kept.where("text is null or length(text) < 30").count() == 0 and kept.where("doc_id = 11").count() == 1


def test_a_host_that_fails_throughout_loses_its_other_documents(spark):
    good = words(8, 40)
    rows = [(i, good + str(i) if i % 100 == 0 else "short", "bad") for i in range(300)]
    rows += [(1000 + i, good + str(i), f"h{i % 20}") for i in range(400)]
    kept = host_quality.good_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.source for r in kept.collect()} == {f"h{i}" for i in range(20)}


def test_the_mix_meets_its_targets(spark, docs):
    rows = [(i, words(i, 5 + i % 7), f"s{i % 4}") for i in range(2000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = curriculum.sizes_of(frame)
    mixed = sizes.join(curriculum.mix_positions(sizes), ["of", "key"])
    sums = mixed.groupBy("of").agg(F.sum(F.size("positions") * F.col("size")).alias("taken"), F.first("target").alias("t"),
                                   F.first("source_size").alias("size")).collect()
    assert all(abs(r.taken - r.t) <= 12 and r.t <= 2 * r["size"] + 1e-6 for r in sums)
    assert sum(r.t for r in sums) == pytest.approx(1.5 * sum(r["size"] for r in sums))
    assert mixed.where("exists(positions, p -> p < 0 or p > 1)").count() == 0
    assert curriculum.training_order(docs).columns == docs.columns


def test_a_long_document_takes_its_time_in_the_mix(spark):
    frame = spark.createDataFrame([(i, "w " * (5000 if i == 7 else 10), "s") for i in range(500)],
                                  "doc_id long, text string, source string")
    rows = [(r.key, r["size"], r.positions) for r in curriculum.mix_positions(curriculum.sizes_of(frame)).join(
        curriculum.sizes_of(frame), ["of", "key"]).collect()]
    total, before = sum(r[1] for r in rows), 0
    target = 1.5 * total
    for _, size, positions in sorted(rows):
        shares = [(p * total + before + size / 2) / target for p in range(2)]
        # the only source gives 5 parts at first and 1 at last
        want = [6 * s / (5 + (25 - 4 * 6 * s) ** 0.5) for s in shares if s <= 1]
        assert positions == pytest.approx(want)
        before += size


def test_slots_are_shared_evenly_and_few_move(docs):
    before, after = (placement.claimed_slots([f"s{i}" for i in range(n)], 10_007) for n in (10, 11))
    assert max(before.count(i) for i in range(10)) - min(before.count(i) for i in range(10)) <= 1
    assert sum(a != b for a, b in zip(before, after)) < 0.3 * len(before)
    assert placement.placed(docs, F.xxhash64("doc_id")).count() == docs.count()


@pytest.mark.parametrize("block", [1, 1 << 20])
def test_benchmark_passages(spark, docs, block, monkeypatch):
    monkeypatch.setattr(benchmark_overlap, "BLOCK_BYTES", block)
    passage = " ".join(words(2, 60).split()[20:34]).upper()
    items = spark.createDataFrame([(1, passage), (2, "short, WORDS"), (2, "short, WORDS"), (3, None), (None, "none of it")],
                                  "item_id long, text string")
    found = {(r.doc.doc_id, r.n_words): r for r in benchmark_overlap.overlaps(docs, items, ["doc_id"]).collect()}
    assert (found[3, 60].n_hit, found[3, 60]["items"], found[3, 60].longest, found[3, 60].longest_start) == (14, ["1"], 14, 20)
    assert (found[7, 3].n_hit, found[8, 3]["items"], found[0, 60].n_hit, found[4, 0].n_hit) == (2, ["2"], 0, 0)


def test_passages_equal_a_search_word_by_word():
    draw = random.Random(9)
    for size in (2, 3, 40):
        names = [f"w{i}" for i in range(size)]
        texts = [[draw.choice(names) for _ in range(draw.randint(0, 60))] for _ in range(12)]
        items = [(str(i), " ".join(draw.choice(texts)[:draw.randint(1, 40)])) for i in range(6)]
        held = [(name, text.split()) for name, text in items if text]
        found = benchmark_overlap.shard_matches([[w.encode() for w in t] for t in texts],
                                                benchmark_overlap.Items([(n, t.encode()) for n, t in items]))
        for text, (hits, names_found, longest, start, _) in zip(texts, found):
            want, which, most = set(), set(), 0
            for name, item in held:
                n = min(10, len(item))
                for i, j in itertools.product(range(len(text)), range(len(item) - n + 1)):
                    if text[i:i + n] == item[j:j + n]:
                        want |= set(range(i, i + n))
                        which.add(name)
                        same = next((k for k, (a, b) in enumerate(zip(text[i:], item[j:])) if a != b),
                                    min(len(text) - i, len(item) - j))
                        most = max(most, same)
            assert (hits, names_found) == (sorted(want), sorted(which))
            # below the length of a passage, words of two short items may add up to a longer match
            assert longest == most if max(longest, most) >= 10 else longest >= most


def test_one_word_repeated_over_and_over_is_no_burden():
    text = [b"la"] * 100_000
    found = list(benchmark_overlap.shard_matches([text, text[:5]], benchmark_overlap.Items([("1", b" ".join(text[:50_000]))])))
    assert (len(found[0][0]), found[0][1:4]) == (100_000, (["1"], 50_000, 0))
    assert found[1] == ([], [], 0, None, None)


def test_damaged_archives_are_salvaged():
    def record(i, payload):
        return (f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{i}>\r\n"
                f"Content-Length: {len(payload)}\r\n\r\n").encode() + payload + b"\r\n\r\n"

    # The damage is made up for the test.
    plain = [record(i, b"text WARC/1.0 %d" % i) for i in range(4)]
    broken = plain[0] + plain[1][:-9] + plain[2] + b"rubbish" + plain[3]
    rows = list(warc.salvage(broken))
    assert [r.get("record_id") for r in rows] == ["0", None, "2", None, "3"]
    assert [r["end"] - r["begin"] for r in rows if r["problem"]] == [len(plain[1]) - 9, 7]
    members = [gzip.compress(p) for p in plain]
    bad = members[1][:20] + b"\0\0\0\0" + members[1][24:]
    rows = list(warc.salvage(members[0] + bad + members[2] + members[3]))
    assert [r["record_id"] for r in rows if not r["problem"]] == ["0", "2", "3"] and sum(bool(r["problem"]) for r in rows) == 1


def test_heads_may_have_any_length():
    head = b"WARC/1.1\r\nWARC-Record-ID: <urn:page:7>\r\nWARC-Target-URI: " + b"a" * 200_000
    whole = head + b"\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
    rows = list(warc.salvage(whole + head + b"\r\n" + whole))
    assert [(r["problem"], r["begin"]) for r in rows] == [
        (None, 0), ("no record head", len(whole)), (None, len(whole) + len(head) + 2)]


def test_pages_survive_the_archive(spark, scratch):
    long = "é" * 600 + "\r\n\r\nWARC/1.1\r\n"
    pages = spark.createDataFrame([(1, "http://a", long), (2, None, long), (3, "b\r\nc", ""), (4, "d", None), (None, "e", long)],
                                  "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/archives")
    rows = {r.record_id: r for r in warc.read_archives(spark, f"{scratch}/archives").collect()}
    assert all(r.problem is None for r in rows.values()) and len(rows) == 5
    assert rows["2"].payload.decode() == long and (rows["1"].record_type, rows["1"].refers_to) == ("revisit", "2")


def test_losses_prefer_texts_like_the_target(spark):
    rows = [(i, words(i % 5, 50) if i % 2 else words(50 + i % 6, 50)) for i in range(60)] + [(99, None), (100, " ")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r.score for r in cross_entropy.loss_differences(frame, frame.where("doc_id % 2 = 1 and doc_id < 40")).collect()}
    assert max(scores[i] for i in range(41, 60, 2)) < min(scores[i] for i in range(40, 60, 2))
    assert scores[99] is None and scores[100] is None


def test_lines_up_to_one_word_apart(spark):
    line = words(9, 14).split()
    texts = [" ".join(line), "x y\n" + " ".join(line[:4] + ["new"] + line[5:]), " ".join(line[:6] + line[7:]) + "\n\nx y",
             " ".join(line[::-1]), " ".join(["one", "two"] + line), None]
    got = line_duplicates.without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.text for r in got.orderBy("doc_id").collect()] == [texts[0], "x y", "", texts[3], texts[4], None]


def test_the_best_tags_are_found():
    draw = np.random.default_rng(1)
    for _ in range(100):
        n = draw.integers(1, 6)
        scores, moves = draw.normal(size=(n, 3)) * 4, np.clip(draw.normal(size=(3, 3)), -1.5, 1.5)

        def total(path):
            return sum(scores[i, t] for i, t in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:]))

        best = max(map(total, itertools.product(range(3), repeat=int(n))))
        assert total(secret_spans.best_tags(scores, moves)) == pytest.approx(best)


def test_secrets_in_new_surroundings_are_found(spark):
    draw = random.Random(3)
    # All credentials are made up for the test.
    keys = ["".join(draw.choices("0123456789abcdef", k=40)) for _ in range(40)]
    rows = [(i, f'{words(i, 30)} token = "{k}" {words(i + 99, 30)}') for i, k in enumerate(keys)]
    rows += [(100 + i, words(200 + i, 80)) for i in range(40)]
    rows += [(998, "x zq81hd72kd92js71ksh28dk1 y " + words(5, 40)), (999, None)]
    got = {r.doc_id: r.found for r in secret_spans.secret_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i].n_base == 2 for i in range(40)) and all(not got[100 + i].spans for i in range(40))
    assert got[998].spans == ["field:2:26"] and got[999].spans == []


def test_toxic_texts_not_learned_from_are_found(spark):
    # The insults are made up for the test.
    rows = [(i, f"{words(i % 50, 30)} {'you grobnik ' if i % 4 == 0 else ''}{words(i % 37, 30)}") for i in range(600)]
    frame = spark.createDataFrame(rows + [(1000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    held = [r for r in toxicity.toxicity(frame, labels).collect() if r.held_out and r.doc_id < 600]
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in held]) > 0.95


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_duplicates.without_near_duplicates(none).count() == 0
    assert host_quality.good_documents(none).count() == 0
    assert curriculum.training_order(none).count() == 0
    assert benchmark_overlap.overlaps(none, none.select(F.col("doc_id").alias("item_id"), "text"), ["doc_id"]).count() == 0
    assert line_duplicates.without_repeated_lines(none).count() == 0
    assert secret_spans.secret_spans(none).count() == 0
    assert toxicity.toxicity(none, spark.createDataFrame([], "doc_id long, toxic int")).count() == 0
    assert cross_entropy.loss_differences(none.select("doc_id", "text"), none).count() == 0
