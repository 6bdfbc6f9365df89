"""Every operator on small texts with nulls, empty and repeated rows, no rows at all, and extra columns."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridcarbon.llm import (
    decontamination, edit_counts, fingerprints, near_duplicates, packing, quality, secret_scan, token_store, toxicity,
)
from gridcarbon.session import new_run_dir
from gridcarbon.sources.tables import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, sequence_id string"
STORY = " ".join(f"word{i}" for i in range(60))
TEXTS = [STORY, STORY + " end", None, "", "  \n", "one", STORY, "Was ist das? Ein  Haus am See.", "x " * 5000]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, "s", None, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def expected(tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    return {i: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(TEXTS)}


def test_store_round_trip(spark, docs, nothing, tokenizer, expected):
    folder = new_run_dir(spark, "store")
    token_store.write_tokens(docs, folder, tokenizer, tokens_per_file=100)
    rows = token_store.read_tokens(spark, folder).orderBy("doc_id").collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == expected
    assert [r.start for r in rows] == np.cumsum([0, *(len(expected[i]) for i in range(len(TEXTS) - 1))]).tolist()
    folder = new_run_dir(spark, "store")
    assert token_store.write_tokens(nothing, folder, tokenizer).count() == 0
    assert token_store.read_tokens(spark, folder).count() == 0


def test_boundaries_return_every_value():
    for values in ([], [0], [5, 5, 5, 900], np.cumsum(np.random.default_rng(1).integers(1, 3000, 2000))):
        values = np.array(values, np.int64)
        bounds = token_store.Boundaries.encode(values)
        assert [bounds.select(i) for i in range(len(values))] == bounds.all().tolist() == values.tolist()


def test_packing_places_every_id_once(docs, nothing, tokenizer, expected):
    rows = packing.pack_documents(docs, tokenizer, max_tokens=64).collect()
    found, places = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(found.setdefault(r.doc_id, []))
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found == expected
    for pieces in places.values():
        ends = np.cumsum([0, *(n for _, n in sorted(pieces))])
        assert [o for o, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 64
    assert packing.pack_documents(nothing, tokenizer).count() == 0


def test_best_fit_equals_a_plain_search():
    lengths = sorted(np.random.default_rng(2).integers(1, 101, 500).tolist(), reverse=True)
    tree, free = packing.OpenSequences(100), []
    for length in lengths:
        fits = [x for x in free if x >= length]
        _, offset = tree.place(length)
        assert offset == 100 - (min(fits) if fits else 100)
        if fits:
            free.remove(min(fits))
        free.append((min(fits) if fits else 100) - length)


def test_fingerprints(docs, nothing):
    rows = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs, 3).collect()}
    assert sorted(rows) == list(range(len(TEXTS)))
    assert rows[0].hashes == rows[6].hashes and rows[2].hashes == rows[4].hashes == []
    assert rows[0].near_next > 0.8 and rows[2].near_next == 1.0 and rows[5].near_next == 0.0
    assert rows[8].edited == "x " * 2500 + STORY[:5000]
    both = docs.where("doc_id = 0").select(fingerprints.merged(
        fingerprints.fingerprint(F.lit(STORY)), fingerprints.fingerprint(F.lit("a b c d e f g"))).alias("m"))
    assert set(rows[0].hashes) >= {x for x in both.first().m if x in rows[0].hashes} != set()
    assert fingerprints.edited_fingerprints(nothing, 3).count() == 0


def test_near_duplicates(docs, nothing):
    groups = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert groups == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 5, 6: 0, 7: 7, 8: 8}
    kept = near_duplicates.without_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(TEXTS) + 1 - 2
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_edits_keep_the_count_exact_round_after_round(spark, nothing, tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    random = np.random.default_rng(3)
    texts = dict(enumerate(x or "" for x in TEXTS * 3))
    trees = stored(edit_counts.count_trees(spark.createDataFrame([*texts.items()], "doc_id long, text string"), tokenizer), "trees")
    for _ in range(3):
        rows = []
        for i, text in texts.items():
            edits = []
            for _ in range(4):
                start, end = sorted(random.integers(0, len(text) + 3, 2).tolist())
                new = str(random.choice(["", " ", "new", " a b", "\n\n", "'s"]))
                end = min(end, start + 30)
                edits.append((start, end, new))
                text = text[:start] + new + text[end:]
            rows.append((i, [None, *edits]))
            texts[i] = text
        edits = spark.createDataFrame(rows, "doc_id long, edits array<struct<start:long,end:long,text:string>>")
        trees = stored(edit_counts.follow_edits(trees.join(edits, "doc_id"), tokenizer), "trees")
        found = {r.doc_id: r for r in trees.collect()}
        for i, text in texts.items():
            assert found[i].text == text and sum(found[i].piece_chars) == len(text)
            assert found[i].n_tokens == sum(found[i].piece_tokens) == len(plain.encode(text, add_special_tokens=False).ids)
        # Every round reads a long text only around its edits.
        assert found[8].encoded_chars < 200 < len(texts[8])
    unedited = edit_counts.follow_edits(trees.withColumn("edits", F.lit(None).cast(edits.schema["edits"].dataType)), tokenizer)
    assert unedited.agg(F.sum("encoded_chars")).first()[0] == 0
    assert edit_counts.count_trees(nothing, tokenizer).count() == 0


def test_secrets(spark, nothing):
    # The credentials are made up for this test.
    texts = ["password=abcdefgh1 and", "the password is required", "Passphrase: x9$Kq2!vRw.", "AKIA" + "Z" * 12, "f" * 32, None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    ranks = {"required": 40, "the": 1}
    found = {r.doc_id: [x.kind for x in r.spans] for r in secret_scan.scan_documents(docs, ranks).collect()}
    assert found == {0: ["assign"], 1: [], 2: ["guess"], 3: ["access"], 4: ["hex"], 5: [], 6: []}
    clean = secret_scan.redact_documents(docs, ranks)
    assert [r.text for r in clean.orderBy("doc_id").collect()][:2] == ["[REDACTED] and", "the password is required"]
    assert all(not r.spans for r in secret_scan.scan_documents(clean, ranks).collect())
    assert secret_scan.common_words(nothing) == {}


def test_secrets_under_longer_names_and_beyond_known_formats():
    # The credentials are made up for this test.
    for text in ("DB_PASSWORD=Xk#9vQ!2mZ", "client_secret: 'a$Kq2!vRw9'", "AWS_SECRET_ACCESS_KEY=q7$Lw/2nVx+Zt", "user_pin2 = 'x9$Kq2!vRw'"):
        (kind, _, end), = [x for x in secret_scan.find_secrets(text, {}) if x[0] == "guess"]
        assert text[end:] in ("", "'")
    text = "password=Tr0ub4dor&3xQ!z"
    assert secret_scan.find_secrets(text, {}) == [("assign", 0, 18), ("guess", 0, len(text))]
    for text in ("the secretary was Wojciechowska", "her opinion: Wojciechowska"):
        assert secret_scan.find_secrets(text, {}) == []


def test_common_words_do_not_depend_on_partitions(spark):
    # "rare" has 3 % of all words, but only 1 % of those in the second part.
    texts = ["rare " * 5 + "filler " * 95, "rare " + "filler " * 99]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for parts in (docs.coalesce(1), docs.where("doc_id = 0").union(docs.where("doc_id = 1"))):
        assert secret_scan.common_words(parts, 0.03) == {"filler": 1, "rare": 2}
    # Summed counts: 5 + 1 of 200 words.
    assert secret_scan.common_words(docs, 0.031) == {"filler": 1}


def test_decontamination(spark, docs, nothing):
    question = "Which of the seven old bridges over the river was built first? The stone bridge near the mill."
    items = spark.createDataFrame([(7, question), (8, None), (9, "")], "item_id long, text string")
    more = docs.unionByName(spark.createDataFrame(
        [(50, STORY + " " + question.lower() + " " + STORY, None, None, None, None)], SCHEMA))
    found = decontamination.contaminated(more, items).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(50, 7)]
    assert decontamination.without_items(more, items).count() == docs.count()
    assert decontamination.contaminated(nothing, items).count() == 0
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0


def test_items_found_do_not_depend_on_turns(spark, monkeypatch):
    random = np.random.default_rng(6)
    words = [[f"w{w}" for w in random.zipf(1.3, n) % 500] for n in random.integers(15, 60, 40)]
    items = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(words)], "item_id long, text string")
    docs = spark.createDataFrame([(i, " ".join(x[:len(x) * 4 // 5])) for i, x in enumerate(words)], "doc_id long, text string")
    find = lambda: sorted(tuple(x) for x in decontamination.contaminated(docs, items, overlap=0.0).collect())
    whole = find()
    monkeypatch.setattr(decontamination, "INDEX_BYTES", sum(map(len, words)) * 512 // 3)
    parts = find()
    assert whole and [x[:2] for x in parts] == [x[:2] for x in whole]
    assert [x[2] for x in parts] == pytest.approx([x[2] for x in whole])


def test_index_grows_with_the_words_of_items_only():
    index = decontamination.Index([(i, " ".join(f"w{i}x{j}" for j in range(20))) for i in range(2000)])
    assert sum(x.nbytes for x in vars(index).values() if isinstance(x, np.ndarray)) < 64 * 2000 * 20


def test_index_finds_all_that_a_full_search_finds():
    random = np.random.default_rng(4)
    items = [(i, " ".join(f"w{w}" for w in random.zipf(1.4, 20) % 200)) for i in range(60)]
    index = decontamination.Index(items)
    for _ in range(40):
        words = random.choice(len(index.words), 40, replace=False).tolist()
        scores: dict[int, float] = {}
        for w in words:
            for item, score in index.postings[w]:
                scores[item] = scores.get(item, 0) + score
        wanted = {item for item, score in scores.items() if score >= 0.4}
        assert {item for item, _ in index.search(words, 0.4)} == wanted


@pytest.mark.parametrize("method, bad", [(quality, "JUNK!! "), (toxicity, "awful ")])
def test_classifiers_learn_and_stand_odd_rows(spark, docs, nothing, method, bad):
    random = np.random.default_rng(5)
    text = lambda: " ".join(f"word{i}" for i in random.integers(0, 50, 30)) + ". "
    labels = np.arange(400) % 2
    positive = method is toxicity
    texts = pa.array([text() + (bad * 3 if (label == 1) == positive else "") + text() for label in labels])
    model = method.train(texts, labels)
    assert ((model.scores(texts) >= 0.5) == labels).mean() > 0.95
    scores = [r.score for r in quality.score_documents(docs, model).collect()]
    assert len(scores) == len(TEXTS) and all(0 <= s <= 1 for s in scores)
    rows = spark.createDataFrame([(0, 1, 0), (1, 0, 1), (1, 0, 1), (2, None, None)], "doc_id long, quality int, toxic int")
    assert len(method.fit(docs, rows).weights) == method.BUCKETS
    empty = rows.limit(0)
    assert 0 <= method.fit(nothing, empty).scores(pa.array([""]))[0] <= 1


def test_toxicity_scale_follows_documents_left_out():
    model = toxicity.Model(np.zeros(toxicity.BUCKETS), -3.0)
    texts = pa.array(["fine."] * 50)
    assert toxicity.calibrate(model, texts, np.arange(50) % 2).scores(texts)[0] == pytest.approx(0.5, abs=0.1)
    surer = toxicity.calibrate(model, texts, (np.arange(50) == 0).astype(int)).scores(texts)[0]
    assert surer < 0.15


def test_toxic_documents_name_their_sentences(spark, docs, nothing):
    texts = pa.array([f"Plain words {i}. " + ("Awful awful! " if i % 2 else "Kind words! ") + "The end." for i in range(400)])
    model = toxicity.train(texts, np.arange(400) % 2)
    rows = [(0, "The end. Awful awful! Plain words. Awful awful! Plain"), (1, "Kind words. The end."), (2, None), (None, "Awful!")]
    found = {r.doc_id: r for r in toxicity.judge_documents(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert {i: [(x.sentence, x.text.strip()) for x in r.sentences] for i, r in found.items()} == {
        0: [(1, "Awful awful!"), (3, "Awful awful!")], 1: [], 2: []}
    # Where no sentence is likely by itself, a toxic document still names one.
    even = toxicity.Model(np.zeros(toxicity.BUCKETS), -0.5)
    [row] = toxicity.judge_documents(spark.createDataFrame([(0, "One. Two. Three.")], "doc_id long, text string"), even).collect()
    assert row.score > 0.5 and len(row.sentences) == 1
    plain = {r.doc_id: r.score for r in quality.score_documents(docs, model).collect()}
    assert {r.doc_id: r.score for r in toxicity.judge_documents(docs, model).collect()} == plain
    assert toxicity.judge_documents(nothing, model).count() == 0
