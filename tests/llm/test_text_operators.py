from __future__ import annotations

import random
import re

import numpy as np
import plain
import pyarrow as pa
import pytest
from conftest import frame
from pyspark.sql import functions as F

from duet.llm import decontamination, personal_data, quality_rules, repeated_passages, shingle_join
from duet.llm.license_scan import NOTICES, scan_licenses

WORDS = "ab bc cd de É é x1".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.mark.parametrize("words, percent, block", [(4, 85, None), (5, 80, None), (4, 85, 500)])
def test_components_match_all_pairs(spark, near_copies, monkeypatch, words, percent, block):
    if block:  # blocks in several parts
        monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", block)
    got = shingle_join.similar_documents(frame(spark, near_copies), words, percent).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == plain.components(near_copies, words, percent)
    assert len(got) == len(near_copies)


def test_repeated_rows_of_a_block_count_once(spark):
    rows = [(1, 0, doc, int(doc != 1), [7, 8, 9]) for doc in (1, 1, 2, 2, 3)]
    links = shingle_join._part_links(spark.createDataFrame(rows, "pivot long, part int, doc long, role int, shingles array<long>"), 80)
    assert sorted(map(tuple, links.select("a", "b").collect())) == [(1, 2), (1, 3)]


def test_components_of_an_empty_table(spark):
    assert shingle_join.similar_documents(frame(spark, [])).collect() == []


@pytest.mark.parametrize("sizes", [(0, 1, 2, 4, 5, 6, 9, 10, 11, 30), (10, 15, 30)])
def test_benchmark_hits_match_every_window(spark, sizes):
    rng = random.Random(1)
    items = [(i, sentence(rng, rng.choice(sizes))) for i in range(20)] + [(99, None)]
    docs = [(i, f"{sentence(rng, rng.choice([0, 3, 12, 60]))} {rng.choice(items)[1] or ''} {sentence(rng, 4)}") for i in range(80)] + [(100, None), (101, "")]
    got = decontamination.contaminated_words(frame(spark, docs), frame(spark, items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in got.collect()} == plain.benchmark_hits(docs, items)


@pytest.mark.parametrize("rows, common", [(100_000, 5000), (30, 5000), (30, 12), (100_000, 0)])
def test_repeated_passages_match_every_start(spark, monkeypatch, rows, common):
    monkeypatch.setattr(repeated_passages, "TASK_ROWS", rows)
    monkeypatch.setattr(repeated_passages, "COMMON_ROWS", common)
    rng = random.Random(4)
    passages = [sentence(rng, 40) for _ in range(6)]
    docs = []
    for i in range(150):
        p, a = rng.choice(passages), rng.randrange(40)
        docs.append((i, sentence(rng, rng.choice([0, 3, 20])) + p[a:a + rng.randrange(120)] + sentence(rng, 5) + rng.choice(["", rng.choice(passages), "xy " * 40])))
    docs += [(200 + i, t) for i, t in enumerate(["", None, "a" * 49, "a" * 49, "b" * 50, "b" * 50, "c" * 300])]
    got = repeated_passages.remove_repeated_passages(frame(spark, docs)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == plain.without_repeats(docs)


def test_a_common_passage_is_not_dealt_to_one_task(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "COMMON_ROWS", 50)
    rng = random.Random(8)
    noise = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(60))
    docs = [(i, noise() + "a short passage that stands in each of these documents" + noise()) for i in range(600)]
    texts = frame(spark, docs, "doc long, text string")
    dealt = repeated_passages._surroundings(texts, *repeated_passages._bits(repeated_passages._shared_anchors(texts)))
    assert dealt.where("around is not null").groupBy("anchor").count().agg(F.max("count")).first()[0] <= 50
    got = repeated_passages.remove_repeated_passages(frame(spark, docs)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == plain.without_repeats(docs)


def test_deep_shallow_order_sorts():
    rng = random.Random(2)
    rows = [b"x" * rng.choice([0, 30]) + bytes(rng.choice(b"ab") for _ in range(40)) for _ in range(400)]
    rows = [r[:40] for r in rows] + [b"x" * 40] * 3
    order = repeated_passages.deep_shallow_order(np.frombuffer(b"".join(rows), np.uint8).reshape(-1, 40))
    assert [rows[i] for i in order] == sorted(rows)


def test_personal_spans_match_patterns():
    rng = random.Random(2)
    texts = ["".join(rng.choice("ab1234.@+- ()é:/") for _ in range(rng.randrange(60))) for _ in range(20_000)]
    # Made-up numbers and addresses.
    texts += ["4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1 ", "x@y.z@a.b", "+1 (555) 555-0100", "1.2.3.4.5.6.7.8", ""]
    for text in texts:
        found = personal_data.personal_spans(text)
        assert {k: found[k] for k in personal_data.BASE_KINDS} == plain.personal_spans(text), text


def test_announced_identifiers_are_found():
    text = 'token = "0123abcd0123" ssh://joe:pw@host.example'  # made up for the test
    found = personal_data.personal_spans(text)
    assert [text[a:b] for a, b in found["account"]] == ["0123abcd0123"]
    assert [text[a:b] for a, b in found["login"]] == ["joe:pw@"]


def test_rule_counts_match_plain_counting():
    texts = [None, "", "a", "a b c a b c", "a\na\n\n \nb | #x\r\nb | #x", "é é é é é", "w " * 5000, "x" * 9000]
    counts = quality_rules.rule_counts(pa.array(texts))
    assert [tuple(int(counts[c][i]) for c in quality_rules.COUNTS[:5]) for i in range(len(texts))] == list(map(plain.rule_counts, texts))


def test_forest_rejects_symbol_noise_and_keeps_prose(spark):
    rng = random.Random(5)
    prose = lambda: ". ".join(" ".join("".join(rng.choice("abcdefg") for _ in range(rng.randrange(2, 9))) for _ in range(12)) for _ in range(8))
    docs = [(i, prose()) for i in range(200)] + [(200 + i, prose().replace(" ", "*** ")) for i in range(40)] + [(300, None), (301, "short")]
    labels = [(i, 1) for i in range(100)] + [(200 + i, 0) for i in range(20)]
    got = quality_rules.judge_documents(frame(spark, docs).withColumn("path_length", F.lit("clash")), frame(spark, labels, "doc_id long, quality int")).collect()
    kept = {r.doc_id for r in got if r.kept}
    assert len(got) == len(docs) and len(kept & set(range(200))) >= 196 and not kept & set(range(200, 302))
    unlabelled = quality_rules.judge_documents(frame(spark, docs[:3] + docs[-1:]), frame(spark, [], "doc_id long, quality int")).collect()
    assert {r.doc_id: r.kept for r in unlabelled} == {0: True, 1: True, 2: True, 301: False}


def test_licenses_are_found_anywhere(spark):
    rng = random.Random(6)
    texts = [sentence(rng, n) + " " + notice + " " + sentence(rng, m) for n, m in ((0, 0), (7, 300), (999, 3)) for notice in
             ("Released under the MIT License.", "licensed under the Apache License\nVersion 2.0", "This work is licensed under the GNU General Public License, version 3.", "nothing here")]
    got = {r.doc_id: r.licenses for r in scan_licenses(frame(spark, list(enumerate([*texts, None, "", "MIT"])))).collect()}
    assert [got[i] for i in range(len(got))] == [["MIT"], ["Apache-2.0"], ["GPL-3.0"], []] * 3 + [[], [], []]


def test_licenses_that_differ_in_a_word(spark):
    header = "This program is free software; you can redistribute it and/or modify\n * it under the terms of the {} as published by\n * the Free Software Foundation; either version {} of the License, or\n * (at your option) any later version."
    gpl, agpl = "GNU General Public License", "GNU Affero General Public License"
    cases = [(header.format(gpl, 2), ["GPL-2.0"]), (header.format(gpl, 3), ["GPL-3.0"]), (header.format(agpl, 3), ["AGPL-3.0"]),
             (f"licensed under the {gpl}, version 2", ["GPL-2.0"]), (f"This work is licensed under the {gpl}, version 3.", ["GPL-3.0"]),
             (f"This work is licensed under the {gpl}.", ["GPL"]), (header.format(gpl, 2) + " x y " * 40 + header.format(gpl, 3), ["GPL-2.0", "GPL-3.0"]),
             ("Licensed under CC BY-SA 4.0.", ["CC-BY-SA-4.0"]), ("Licensed under CC BY 4.0.", ["CC-BY-4.0"])]
    rng = random.Random(3)
    docs = [(i, sentence(rng, 30 * (i % 2)) + " " + text + " " + sentence(rng, 70)) for i, (text, _) in enumerate(cases)]
    got = {r.doc_id: r.licenses for r in scan_licenses(frame(spark, docs)).collect()}
    assert got == {i: names for i, (_, names) in enumerate(cases)}


def test_licenses_match_a_plain_search(spark):
    """Whole notices between other words, found by looking for each notice's words everywhere."""
    words = lambda text: re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.lower())
    notices = [(name, words(text)) for name, texts in NOTICES.items() for text in texts]
    rng = random.Random(4)
    docs = []
    for i in range(150):
        parts = [sentence(rng, rng.randrange(8, 60))]
        for _ in range(rng.randrange(3)):
            parts += [rng.choice([t for texts in NOTICES.values() for t in texts]), sentence(rng, rng.randrange(8, 60))]
        docs.append((i, " ".join(parts)))
    expected = {}
    for i, text in docs:
        have, found = words(text), []
        for name, notice in notices:
            found += [(at, at + len(notice), name) for at in range(len(have)) if have[at:at + len(notice)] == notice]
        expected[i] = sorted({n for a, b, n in found if not any(c <= a and b <= d and (c, d) != (a, b) for c, d, _ in found)})
    got = {r.doc_id: r.licenses for r in scan_licenses(frame(spark, docs)).collect()}
    assert got == expected


def test_short_notices_are_found_word_for_word(spark):
    texts = ["All rights reserved.", "a b c d e f ALL RIGHTS\nRESERVED! All rights reserved", "all rights are reserved", "all rights", "reserved", "b Licence X c"]
    got = {r.doc_id: r.notices for r in scan_licenses(frame(spark, list(enumerate(texts)))).collect()}
    assert [got[i] for i in range(len(got))] == [["All-Rights-Reserved:0"], ["All-Rights-Reserved:6", "All-Rights-Reserved:9"], [], [], [], []]
    own = scan_licenses(frame(spark, list(enumerate(texts))), {"X": ["Licence X", "?"]}).where("n_notices > 0").collect()
    assert [(r.doc_id, r.notices) for r in own] == [(5, ["X:1"])]


def test_personal_data_in_linear_time():
    # Made-up texts that would take hours if each digit or cue word were tried against all that follows.
    from time import process_time
    from duet.llm.personal_data import personal_spans as found
    began = process_time()
    million = 1_000_000
    assert not any(found("7" * million).values()) and not found("1." * (million // 2) + "x")["email"]
    assert found("token" * (million // 5) + "9")["account"] == [(5, million + 1)] and not found("token" * (million // 5))["account"]
    for text in ("+1(" * (million // 3), "a@" * (million // 2), "http://a:" * (million // 9), "1 " * (million // 2), "a@" + "b" * million):
        found(text)
    assert process_time() - began < 60
