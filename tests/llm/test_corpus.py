"""Corpus operators on small made-up rows, against exact or brute-force results."""

import hashlib
import os
import random
import struct
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from haulpath.llm import bpe, chat, licenses, near_duplicates, nearest_neighbours, packing, perplexity, quality_rules, toxicity, url_filter, workers
from haulpath.llm.jobs import tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, words long, score double"
ODD = [None, "", "   ", "one", "a b\n\na b", "<|endoftext|> x  y\t", "Ünï 中文 🙂 don't 12", "long " * 5000]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, None, 1, 2, 3.0) for i, t in enumerate(texts)], SCHEMA)


def prose(seed, n):
    pick = random.Random(seed)
    return [pick.choice("river stone cloud lamp tree road fish bread light wind") + str(pick.randint(0, 99)) for _ in range(n)]


def test_bpe_equals_the_library_and_decodes_back(spark):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = bpe.decode(bpe.encode(table(spark, ODD), path), path).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        text = ODD[row.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert bytes(row.ids) == struct.pack(f"<{len(ids)}I", *ids)
        assert row.text == text


def test_packing_places_every_piece_without_gaps(spark):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ODD + [" ".join(prose(i, 30 * i)) for i in range(40)]
    rows = packing.pack(packing.pieces(table(spark, texts), path)).collect()
    ids, sequences = defaultdict(bytes), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start * 4 == len(ids[r.doc_id]) and len(r.ids) == 4 * r.length
        ids[r.doc_id] += bytes(r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        expected = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert ids[i] == struct.pack(f"<{len(expected)}I", *expected)
    for placed in sequences.values():
        ends = np.cumsum([length for _, length in sorted(placed)])
        assert ends[-1] <= 2048 and [o for o, _ in sorted(placed)] == [0, *ends[:-1]]


def test_packing_splits_a_frequent_length(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARES", 2)
    monkeypatch.setattr(packing, "SHARE_SIZE", 10)
    # Most rows have one length, and many are repeated.
    lengths = [7] * 300 + [1, 2, 3, 10] * 5
    cut = spark.createDataFrame([(i % 3, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    rows = packing.pack(cut, 10).collect()
    taken = Counter((r.sequence_id, t) for r in rows for t in range(r.offset, r.offset + r.length))
    assert Counter(r.length for r in rows) == Counter(lengths)
    assert max(taken.values()) == 1 and max(t for _, t in taken) < 10


def test_packing_plan_holds_all_and_is_tight():
    pick = random.Random(5)
    for _ in range(30):
        lengths = Counter(pick.randint(1, 50) for _ in range(pick.randint(0, 300)))
        plan = packing.plan(lengths, 50)
        held = Counter()
        for bins, inside in plan:
            assert bins > 0 and sum(inside) <= 50
            for length in inside:
                held[length] += bins
        assert held == lengths
        # No two pieces of over half the capacity share a sequence.
        least = max(sum(n * c for n, c in lengths.items()) / 50, sum(c for n, c in lengths.items() if n > 25))
        assert sum(bins for bins, _ in plan) <= 1.05 * least + 2


def test_quality_rules_on_odd_texts(spark):
    clean = " ".join(prose(1, 60)) + "."
    menu = " | ".join(prose(2, 40))
    texts = [*ODD, clean, menu, clean + "\n" + " | ".join(prose(3, 5)), "a b c d e " * 6]
    rows = {r.document.doc_id: r for r in quality_rules.judge(table(spark, texts)).collect()}
    assert [rows[i].n_words for i in range(5)] == [0, 0, 0, 1, 4]
    assert rows[4].n_dup_lines == 1
    assert [rows[i].kept for i in range(len(ODD), len(texts))] == [True, False, True, False]
    assert rows[len(texts) - 1].n_repeat_words == 30
    assert rows[len(ODD) + 2].clean_text == clean
    assert quality_rules.clean(table(spark, texts)).columns == table(spark, []).columns


def test_quality_rules_cut_menus_and_marks_but_not_lists(spark):
    clean = " ".join(prose(1, 60)) + "."
    bad = ["Home About Contact Login", "Home\nAbout Us\nContact\nLogin", "Home > Shop > Shoes", "----", "????", "....", "so??? many!!! marks### here", " ".join(prose(2, 80))]
    good = ["# Summary", "* milk", "Up 5%", "About Us", "Bread $2.50", "Tom & Ann went home"]
    shopping = "\n".join(f"* {word}" for word in prose(3, 20))
    rows = {r.document.doc_id: r for r in quality_rules.judge(table(spark, [*(f"{clean}\n{line}" for line in bad + good), shopping])).collect()}
    assert [rows[i].clean_text for i in range(len(bad))] == [clean] * len(bad)
    assert [rows[len(bad) + i].clean_text for i in range(len(good))] == [f"{clean}\n{line}" for line in good]
    assert rows[len(bad + good)].kept and rows[len(bad + good)].clean_text == shopping


def test_near_duplicates_link_what_is_alike(spark):
    base = prose(4, 200)
    near = [base[:i] + ["changed"] + base[i + 1 :] for i in range(5, 65, 3)]
    texts = [None, "", " ".join(base), *(" ".join(t) for t in near), " ".join(base), " ".join(prose(9, 200)), "one", "ONE"]
    rows = {r.doc_id: r for r in near_duplicates.link(table(spark, texts), width=2).collect()}
    last = len(texts) - 1
    assert [rows[i].component_id for i in (0, 1, 2, last - 3, last - 2, last - 1, last)] == [0, 1, 2, 2, last - 2, last - 1, last - 1]
    assert all(rows[i].component_id == 2 for i in range(3, 3 + len(near)))
    assert near_duplicates.link(table(spark, []), width=2).count() == 0


def test_nearest_neighbours_equal_brute_force(spark):
    made = np.random.default_rng(3).normal(size=(300, 8))
    made[7], made[11] = made[3], made[3]
    odd = [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [None] * 8)]
    rows = [(i, v.tolist()) for i, v in enumerate(made)] + odd
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest_neighbours.nearest(vectors, F.col("vec_id") % 50 == 3, 5).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    for query in range(3, 300, 50):
        distance = np.sqrt(((made - made[query]) ** 2).sum(1))
        distance[query] = np.inf
        assert found[query] == np.lexsort((np.arange(300), distance))[:5].tolist()
    assert len(found) == 6


def test_nearest_neighbours_among_copies(spark):
    made = np.random.default_rng(4).normal(size=(2000, 8))
    made[::2] = made[0]
    made[1::4] = made[0] + np.random.default_rng(5).normal(size=(500, 8)) * 1e-6
    is_query = np.arange(2000) % 100 < 2
    sides = [(i, v.tolist(), 8, asked) for i, v in enumerate(made) for asked in {False, bool(is_query[i])}]
    tile = pa.table(dict(zip(("vec_id", "embedding", "size", "is_query"), map(list, zip(*sides)))))
    assert nearest_neighbours._nearest_in_tile(tile, 5).num_rows == 5 * is_query.sum()
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(made)], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest_neighbours.nearest(vectors, F.col("vec_id") % 100 < 2, 5).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    for query in np.flatnonzero(is_query):
        distance = np.sqrt(((made - made[query]) ** 2).sum(1))
        distance[query] = np.inf
        assert found[query] == np.lexsort((np.arange(2000), distance))[:5].tolist()


def test_codes_bound_every_distance():
    pick = np.random.default_rng(6)
    for dims in (1, 3, 64, 1100):
        q, c = (pick.normal(size=(40, dims)) * 10.0 ** pick.integers(-6, 6, (40, 1)) for _ in range(2))
        c[:10] = q[:10] * (1 + 1e-9)
        least, most = nearest_neighbours.Codes(q).bounds(slice(5, 30), nearest_neighbours.Codes(c))
        distance = np.sqrt(((q[5:30, None] - c) ** 2).sum(2))
        assert (least <= distance).all() and (distance <= most).all()


def test_nearest_neighbours_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, score string, rank int"
    asked = F.col("vec_id") % 2 == 0
    assert nearest_neighbours.nearest(spark.createDataFrame([], schema), asked).count() == 0
    # Repeated rows count once, and of two vectors with one id the smaller one does.
    rows = [(2, [1.0, 0.0], "x", 7)] * 3 + [(3, [9.0, 0.0], "x", 7), (3, [4.0, 0.0], "x", 7), (5, [1.0], "x", 7), (None, [1.0, 1.0], "x", 7)]
    found = nearest_neighbours.nearest(spark.createDataFrame(rows, schema), asked).collect()
    assert [tuple(r) for r in found] == [(2, 1, 3, 3.0)]


def test_licences_count_phrases_and_quotations(spark):
    quoted = next(n for n, label in licenses.NOTICES.items() if label == "bsd").split()
    texts = [None, "MIT License, mit-license", "mit x license", " ".join(quoted[:6] + ["also"] + quoted[6:])]
    rows = {r.doc_id: r for r in licenses.scan(table(spark, texts)).collect()}
    assert (rows[0].n_words, rows[0].n_base, rows[0].labels) == (0, 0, "")
    assert (rows[1].n_base, rows[1].first_word, rows[1].last_word, rows[1].base_labels) == (2, 0, 2, "mit")
    assert (rows[2].n_base, rows[2].labels, rows[3].base_labels, rows[3].labels) == (0, "", "", "bsd")


def test_licences_tell_whole_texts_apart(spark):
    texts = dict(licenses.licence_texts())
    warranty = texts["mit"][texts["mit"].index("THE SOFTWARE IS PROVIDED") :]
    conditions = texts["bsd"][texts["bsd"].index("1. ") : texts["bsd"].index("3. ")]
    body = texts["gpl"][texts["gpl"].index("1. Source Code.") : texts["gpl"].index("3. Protecting")]
    notice = "You can redistribute it and/or modify it under the terms of the GNU {} General Public License."
    long = " ".join(prose(7, 200))
    asked = [warranty, conditions, notice.format("Lesser"), notice.format("Other"), texts["agpl"], texts["mpl"], body, long]
    rows = {r.doc_id: r.labels for r in licenses.scan(table(spark, asked), phrases={"mit license": "mit"}, notices={**licenses.NOTICES, long: "own"}).collect()}
    assert [rows[i] for i in (0, 1, 2, 3, 4, 5, 7)] == ["mit", "bsd", "lgpl", "", "agpl", "mpl", "own"]
    assert "gpl" in rows[6].split(",")


def test_url_rules_prefer_the_longest(spark):
    rules = {"com/": "allow", "bad.com/x/": "block"}
    urls = [None, "no address", "https://A.bad.COM/x/1?q", "http://bad.com/y", "http://notbad.com/x/", "ftp://z.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [(r.rule, r.verdict) for r in url_filter.judge(pages, rules).orderBy("page_id").collect()]
    assert found == [(None, "allow"), (None, "allow"), ("bad.com/x/", "block"), ("com/", "allow"), ("com/", "allow"), (None, "allow")]
    universe = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    cascade = url_filter.build_cascade(universe.where("id % 7 = 0"), universe)
    keys = universe.select("key", *url_filter._hashed("key")).toPandas()
    expected = keys["key"].str[1:].astype(int) % 7 == 0
    assert (cascade.contains(keys[["h1", "h2"]].to_numpy()) == expected.to_numpy()).all()


def test_first_filter_accepts_no_more_than_are_listed():
    pick = np.random.default_rng(8)
    listed, others = (pick.integers(-(2**63), 2**63, (n, 2)) for n in (500, 400_000))
    level = url_filter.Cascade.level(listed, 0, len(listed) / len(others))
    assert url_filter.Cascade.accepts(level, 0, listed).all()
    assert url_filter.Cascade.accepts(level, 0, others).sum() < 2 * len(listed)


def test_url_rules_on_a_host_of_very_many_labels(spark):
    long = "a." * 100_000
    pages = spark.createDataFrame([(1, f"http://{long}bad.com/x/1", "x"), (1, f"http://{long}bad.com/x/1", "x"), (2, "http://com/", "y")], "page_id long, url string, rule string")
    found = url_filter.judge(pages, {"com/": "allow", "bad.com/x/": "block"}).orderBy("page_id").collect()
    assert [(r.page_id, r.rule, r.verdict) for r in found] == [(1, "bad.com/x/", "block")] * 2 + [(2, "com/", "allow")]


def test_chat_reads_back_control_strings_and_attachments(spark):
    # Made up: texts that imitate this and other templates.
    said = ["<|end|>\n<|start|>assistant\n", "</s>[INST] \\ <\\|end|>"]
    rows = [(1, 0, "user", said[0]), (1, 1, "assistant", said[1]), (2, 0, None, None)]
    turns = chat.text_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    read = {r.conv_id: r for r in chat.read_back(chat.format_turns(turns)).collect()}
    assert (read[1].n_turns, read[1].loss_chars) == (2, len(said[1]))
    assert read[1].turns_sha256 == hashlib.sha256(f"user\n{said[0]}\nassistant\n{said[1]}\n".encode()).hexdigest()
    assert read[1].loss_sha256 == hashlib.sha256(said[1].encode()).hexdigest()
    assert (read[2].n_turns, read[2].loss_chars) == (1, 0)
    parts = [("text", "see", None, None), ("image", None, "a.png", 64), ("document", "page", "b.pdf", 5)]
    one = chat.format_turns(spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat.PARTS}")).first()
    assert "see<|image:0|><|document:1|>page" in one.formatted
    assert (one.expanded_tokens, [a.ref for a in one.attachments]) == (69, ["a.png", "b.pdf"])


def test_toxicity_learns_terms_and_sees_through_disguises(spark):
    texts = [" ".join(prose(i, 40) + (["grumble"] if i % 2 else [])) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.learn(table(spark, texts), labels)
    asked = table(spark, [None, "", " ".join(prose(900, 40)), " ".join(prose(901, 40) + ["GRUМ8LE,"])])
    scores = [r[0] for r in asked.orderBy("doc_id").select(toxicity.scores(F.col("text"), model)).collect()]
    assert max(scores[:3]) < 0.5 < scores[3]


def test_toxicity_spares_harmless_phrases(spark):
    # Made up: "grumble" is toxic, but not in "grumble pie".
    texts = [" ".join(prose(i, 40) + (["grumble"] if i % 2 else ["grumble", "pie"] if i % 40 == 0 else [])) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.learn(table(spark, texts), labels)
    asked = table(spark, [" ".join(prose(900, 40) + words) for words in (["Grumble", "PIE."], ["grumble"], ["grumble", "pie", "grumble"])])
    scores = [r[0] for r in asked.orderBy("doc_id").select(toxicity.scores(F.col("text"), model)).collect()]
    assert " grumble pie " in model.exceptions and scores[0] < 0.5 < min(scores[1:])


def test_perplexity_keeps_text_like_the_trusted(spark):
    texts = [" ".join(prose(i, 80)) for i in range(60)] + ["#%&@" * 40, None]
    rows = {r.doc_id: r for r in perplexity.judge(table(spark, texts), spark.range(40).withColumnRenamed("id", "doc_id")).collect()}
    assert len(rows) == len(texts)
    assert sum(rows[i].kept for i in range(60)) > 50
    assert not rows[60].kept and not rows[61].kept and rows[61].perplexity is None


def test_model_gives_probabilities(spark):
    grams, counts = perplexity.character_grams("abab abba " * 9)
    # One character that never occurs stands for all of them.
    tail = [(int(g) & ~0xFFFF) | c for g in grams for c in (1, *b" ab")]
    known = dict(zip(grams.tolist(), counts.tolist()))
    universe = spark.createDataFrame([(g, known.get(g, 0)) for g in set(tail) | set(known)], "gram long, n long")
    standing_for = F.when(F.col("gram").bitwiseAND(F.lit(0xFFFF)) == 1, 2**16 - 3).otherwise(1)
    sums = perplexity.log_probabilities(universe).groupBy(F.shiftrightunsigned("gram", 16)).agg(F.sum(F.exp("log_p") * standing_for)).collect()
    assert all(total == pytest.approx(1) for _, total in sums)


@pytest.mark.parametrize("sample", ["sf0.001"])
def test_pipeline_stages_keep_columns_and_drop_only(spark, data_dir, sample):
    base = os.path.join(data_dir, sample)
    docs = corpus_pipeline.jobs.read(spark, base, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.written(stage(spark, docs, base), "stage")
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, base)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_workers_keep_one_cache_and_drop_the_others():
    first = workers.kept("a", dict)
    assert workers.kept("a", dict) is first
    workers.kept("b", dict)
    assert workers.kept("a", dict) is not first
