"""The operators against brute force, the library they must agree with, exact round trips and held-out labels."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from pilotage.llm import chat, decontamination, jaccard, nearest, pieces, quality, sharding, suffixes, token_counts, toxicity

DATA = os.environ["TEST_DATA_DIR"]
ODD = [None, "", " ", "a", "a  b ", "▁ x", "日本 語 é", "one two three four five six", "one two three four five six"]


def texts(spark, values):
    """Documents with these texts, ids in order, and columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1) for i, t in enumerate(values)]
    return spark.createDataFrame(rows, "doc_id long, text string, `key` string, `print` long")


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(count)]


def test_shards_are_gapless_and_only_the_new_one_gains(spark):
    docs = texts(spark, [str(i % 50) for i in range(3000)] + ODD)
    rows = sharding.assign_shards(docs.union(docs.limit(5)), 8).collect()
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) > 200
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {8}
    assert sharding.assign_shards(docs.limit(0), 8).count() == 0


def test_chats_read_back_as_they_were(spark):
    # Made-up turns that hold the template's own marks.
    said = ["<turn user>\\l", "</turn>", "\\", "", None, "plain > text"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(said)] + [(2, 0, "assistant", "x"), (None, None, None, None)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = chat.format_chats(chats).select(
        "conv_id", "in_order", chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("segments")).alias("learned")
    )
    by_id = {r.conv_id: r for r in got.collect()}
    assert [(t.role, t.text) for t in by_id[1].turns] == [("assistant" if i % 2 else "user", t or "") for i, t in enumerate(said)]
    assert by_id[1].learned == "</turn>" + "" + "plain > text"
    assert (by_id[1].in_order, by_id[2].in_order, by_id[None].in_order) == (True, False, False)


def test_pieces_and_counts_equal_the_librarys(spark):
    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(3)
    values = ODD + ["".join(rng.choice("ab  ▁\né日") for _ in range(rng.randint(1, 200))) for _ in range(300)]
    docs = texts(spark, values)
    for row in pieces.encode_pieces(docs, model).collect():
        ids = library.encode(values[row.doc_id] or "", add_eos=True)
        assert row.piece_ids == ids and row.decoded == library.decode(ids)
    for row in token_counts.token_counts(docs, model, chunk=24, overlap=4).collect():
        assert row.n_tokens == len(library.encode(values[row.doc_id] or ""))


def shingles(text, length):
    found = re.findall("[^\x20\x09-\x0d]+", text or "")
    return {tuple(found[i : i + length]) for i in range(max(1, len(found) - length + 1))} if found else set()


@pytest.mark.parametrize("length,percent,tile", [(4, 85, jaccard.TILE), (5, 80, jaccard.TILE), (5, 80, 6)])
def test_similar_groups_equal_brute_force(spark, monkeypatch, length, percent, tile):
    # With the small tile, clusters are cut into chunks.
    monkeypatch.setattr(jaccard, "TILE", tile)
    values = list(ODD)
    for seed in range(12):
        base = words(seed, 20 + 12 * seed)
        for copy in range(8):
            rng = random.Random(100 * seed + copy)
            changed = [w if rng.random() > 0.01 * copy else "new" + str(rng.random()) for w in base]
            values.append(" ".join(changed))
    sets = [shingles(v, length) for v in values]
    group = list(range(len(values)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(texts(spark, values), length, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("common", [suffixes.COMMON, 3])
def test_repeats_equal_brute_force(spark, monkeypatch, common):
    # Small blocks and buckets, so that passages meet across them; with the low limit most grams count as common.
    monkeypatch.setattr(suffixes, "COMMON", common)
    monkeypatch.setattr(suffixes, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(suffixes, "BUCKET_GRAMS", 300)
    monkeypatch.setattr(suffixes, "RANGES", 2)
    passage = "é".join(words(1, 40))
    values = ODD + [" ".join(words(s, 30)) + (passage if s % 3 else passage[7:90]) + "a" * s for s in range(20, 40)] + ["b" * 200, "b" * 80]
    seen, expected = set(), {}
    for i, value in enumerate(values):
        data = (value or "").encode()
        gone = np.zeros(len(data), bool)
        own = [data[k : k + 50] for k in range(len(data) - 49)]
        for k, string in enumerate(own):
            if string in seen:
                gone[k : k + 50] = True
        seen.update(own)
        expected[i] = bytes(b for b, out in zip(data, gone) if not out)
    marked = suffixes.mark_repeats(texts(spark, values), 50)
    assert marked.columns == ["doc_id", "text", "key", "print", "repeated"]
    got = {r.doc_id: bytes(r.kept) for r in marked.select("doc_id", suffixes.cut_spans(F.col("text"), F.col("repeated")).alias("kept")).collect()}
    assert got == expected
    for row in suffixes.without_repeats(texts(spark, values), 50).collect():
        assert "�" not in row.text


def test_only_documents_emptied_by_the_removal_go(spark):
    passage = " ".join(words(6, 40))
    kept = suffixes.without_repeats(texts(spark, [None, "", passage, passage, "a"]), 50)
    assert kept.columns == ["doc_id", "text", "key", "print"]
    assert {r.doc_id: r.text for r in kept.collect()} == {0: "", 1: "", 2: passage, 4: "a"}


def test_neighbours_reach_the_wanted_recall(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(1500)] + [(5000 + i, [1.0] * 8) for i in range(30)]
    odd = [(9001, None), (9002, [0.0] * 8), (9003, [float("nan")] * 8), (9004, [None] * 8), (None, [1.0] * 8), (9005, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(frame, frame.where("vec_id % 10 = 0"), 5).collect()
    ids = np.array([i for i, _ in rows])
    units = np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    hits = 0
    for query in ids[ids % 10 == 0]:
        near = np.round(units @ units[ids == query][0], 12)
        near[ids == query] = -2
        hits += len(set(ids[np.argsort(-near, kind="stable")[:5]]) & {r.vec_id for r in got if r.query_id == query})
    assert hits >= 0.9 * 5 * (ids % 10 == 0).sum()
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 5010] == [5000, 5001, 5002, 5003, 5004]


def test_every_query_gets_its_neighbours_among_tight_groups(spark):
    rng = np.random.default_rng(3)
    groups = np.repeat(rng.normal(size=(300, 16)), 20, axis=0)
    vectors = np.concatenate([groups + rng.normal(size=groups.shape) / 1000, rng.normal(size=(60, 16))])
    frame = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(frame, frame, 5).groupBy("query_id").count().toPandas()
    assert len(got) == len(vectors) and (got["count"] == 5).all()


def test_vectors_of_every_length_are_searched_among_their_own(spark):
    rng = np.random.default_rng(4)
    vectors = [rng.normal(size=3 if i % 3 else 5) for i in range(300)]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(frame, frame.where("vec_id < 30"), 2).toPandas()
    assert len(got) == 60
    def cosine(a, b):
        return vectors[a] @ vectors[b] / np.linalg.norm(vectors[a]) / np.linalg.norm(vectors[b])
    first = got[got["rank"] == 1].set_index("query_id")["vec_id"]
    exact = [max((j for j in range(300) if j != i and len(vectors[j]) == len(vectors[i])), key=lambda j: cosine(i, j)) for i in range(30)]
    assert sum(first[i] == j for i, j in enumerate(exact)) >= 27


def test_questions_are_found_with_other_numbers_and_names(spark):
    question = "Yesterday the farmer Anna sold 12 apples and 30 pears to her neighbour, then Anna gave away 12 more plums near the old bridge"
    consistent = question.replace("Anna", "Marie").replace("12", "45")
    mixed = "so " + question.replace("12 apples", "45 apples").replace("Anna sold", "Marie sold")
    values = [None, "", "some " + question + " end", consistent, "the farmer sold apples", " ".join(words(4, 300))]
    benchmark = spark.createDataFrame([(7, question), (7, question), (8, None), (None, "x"), (9, "short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.contaminated(texts(spark, values), benchmark).collect()}
    assert set(got) == {(2, 7), (3, 7)}
    assert got[2, 7].literal_windows > 0 and got[3, 7].literal_windows == 0
    windows = {r.windows for r in decontamination.contaminated(texts(spark, [mixed]), benchmark).collect()}
    assert max(windows, default=0) < got[2, 7].windows
    kept = decontamination.without_leaks(texts(spark, values), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4, 5]


def test_questions_are_found_in_any_case(spark):
    question = "Gestern verkaufte der Bauer Jörg in der Straße am Fluß 12 Äpfel an Anna, und Οδυσσέας gab ihr später noch drei Birnen dazu"
    benchmark = spark.createDataFrame([(7, question)], "item_id long, text string")
    docs = texts(spark, [question, question.upper(), "so " + question.lower(), "ganz andere Worte"])
    got = {r.doc_id: (r.windows, r.literal_windows) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert set(got) == {0, 1, 2} and len(set(got.values())) == 1
    assert [r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()] == [3]


def test_short_and_dense_questions_are_found(spark):
    short, dense = "What is 17 times 23?", "12 + 30 = 42, 7 * 8 = 56, 90 - 1 = 89, 5 + 6 = 11"
    benchmark = spark.createDataFrame([(7, short), (8, dense), (9, "?")], "item_id long, text string")
    docs = texts(spark, [f"He asked: {short} Nobody knew.", f"Sums: {dense}.", "What is 17 times 24?", "What is 17", "?"])
    got = {(r.doc_id, r.item_id, r.literal_windows) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert got == {(0, 7, 1), (1, 8, 3)}
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()) == [2, 3, 4]


def test_a_few_words_of_a_benchmark_do_not_cost_a_document(spark):
    items = [(1, "Paris"), (2, "the big house"), (3, "Who wrote the first letter?"), (4, "Name the seven seas")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    values = ["Paris is big", "Where? Paris.", "He left the big house", "who wrote the first letter", "Nobody knows who wrote the first letter to us",
              "Quiz\nName the seven seas\nAnswer", "Please name the seven seas"]
    docs = texts(spark, values)
    reported = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert reported == {(0, 1), (1, 1), (2, 2), (3, 3), (4, 3), (5, 4), (6, 4)}
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()) == [0, 1, 2, 4, 6]


def test_names_at_the_start_of_sentences_may_change(spark):
    question = "Tom sees 3 birds. Tom feeds 4 birds. Tom counts 5 birds."
    benchmark = spark.createDataFrame([(7, question)], "item_id long, text string")
    docs = texts(spark, [question.replace("Tom", "Eva"), "so " + question.replace("Tom", "Eva"), "Eva sees 3 birds. Tom feeds 4 birds. Ida counts 5 birds."])
    got = {r.doc_id: (r.windows, r.literal_windows) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert got == {0: (3, 0), 1: (3, 0)}


def test_a_refused_window_binds_no_value(spark):
    question = "Near the old mill 12 workers and 12 farmers were carrying heavy stones all day while 30 children watched them"
    benchmark = spark.createDataFrame([(7, question)], "item_id long, text string")
    mixed, changed = question.replace("12", "45", 1), question.replace("12", "60")
    got = decontamination.contaminated(texts(spark, [changed, f"{mixed.split(' day')[0]}. {changed}"]), benchmark).collect()
    alone, after = sorted(got, key=lambda r: r.doc_id)
    assert after.windows >= alone.windows


def test_classifiers_hold_on_unseen_labels(spark):
    docs = spark.read.parquet(f"{DATA}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{DATA}/sf0.1/labels.parquet").toPandas().set_index("doc_id")
    for job, column, least in ((quality.score_quality, "quality", 0.97), (toxicity.score_toxicity, "toxic", 0.95)):
        scores = job(spark, f"{DATA}/sf0.1").where("held_out").select("doc_id", "score", "predicted").toPandas()
        seen = scores.join(labels, "doc_id", "inner")
        assert (seen["predicted"] == seen[column]).mean() >= least
        assert scores["score"].between(0, 1).all()
    odd = texts(spark, ODD)
    model = quality.fit_quality(docs, spark.read.parquet(f"{DATA}/sf0.001/labels.parquet").limit(0))
    assert {r.quality_score for r in quality.quality_scores(odd, model).collect()} == {0.5}


def test_offending_sentences_are_located(spark):
    # Made-up insults, so that the model has something to learn.
    values = [f"{' '.join(words(i, 9))}. {'you vile fool' if i % 4 == 0 else 'fine day'}. {' '.join(words(i + 999, 9))}." for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    docs = texts(spark, values)
    rows = toxicity.toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    for row in rows:
        found = [values[row.doc_id][s.start : s.end] for s in row.offending]
        assert found == (["you vile fool"] if row.doc_id % 4 == 0 else [])


def test_empty_tables_give_empty_results(spark):
    docs = texts(spark, ["x"]).limit(0)
    model = pieces.read_model()
    assert jaccard.similar_groups(docs).count() == 0
    assert suffixes.mark_repeats(docs).count() == 0
    assert pieces.encode_pieces(docs, model).count() == token_counts.token_counts(docs, model).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.nearest_neighbours(vectors, vectors).count() == 0


def test_filters_give_back_columns_whose_names_they_use_themselves(spark):
    docs = spark.createDataFrame([(i, f"text {i} " + " ".join(words(i, 60)), "mine", 7, 1.5) for i in range(40)],
                                 "doc_id long, text string, repeated string, quality_score int, `a.b` double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    for kept in (suffixes.without_repeats(docs, 100), quality.good_documents(docs, labels, least=0.0)):
        assert kept.columns == docs.columns and kept.exceptAll(docs).isEmpty() and kept.count() == 40


def test_shards_sizes_and_checksums_equal_those_worked_out_by_hand(spark):
    import zlib
    values = [*ODD, "é" * 1000]
    rows = {r.doc_id: r for r in sharding.assign_shards(texts(spark, values), 8).collect()}
    for i, text in enumerate(values):
        data = (text or "").encode()
        assert (rows[i].size, rows[i].text_crc32, rows[i].law) == (len(data) + 1, zlib.crc32(data), "key")
