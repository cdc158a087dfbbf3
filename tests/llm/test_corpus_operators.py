"""Corpus operators against plain computations, on small made-up rows with odd ones among them."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelstats.llm import bpe, exact_search, language_model, nearest, packing, repeats, sharding, simhash, toxicity, url_filter
from reelstats.llm.suffix_array import suffix_array

SCHEMA = "doc_id long, text string, ids string, size string"  # the last two clash with names in use
PASSAGE = "this made-up passage of plain words stands in more than one of the texts"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    prose = [" ".join("".join(rng.choices("abcdeoé", k=rng.randint(2, 7))) for _ in range(rng.randint(1, 60))) for _ in range(30)]
    odd = [None, "", " \n\t", "Word", "<|endoftext|> it's 12€ !?", prose[3], prose[3], prose[4] + " more", "né " * 4000]
    return dict(enumerate([*prose, *odd, f"{prose[5]} {PASSAGE} {prose[6]}", f"{PASSAGE} {prose[7]}"]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return bpe.read_vocabulary(bpe.default_vocabulary())


def test_encoding_equals_the_library(docs, texts, vocabulary):
    library = Tokenizer.from_str(vocabulary)
    for row in bpe.encode_documents(docs, vocabulary).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_long_unbroken_words_equal_the_library(vocabulary):
    letters = random.Random(7)
    # Made-up words without a break, as encoded data and ruled lines have them.
    words = ["".join(letters.choices("abcdefghijklmnopqrstuvwxyz", k=5_000)), "".join(letters.choices("acgt", k=5_000)), "-" * 50_000, "=" * 50_000]
    library = Tokenizer.from_str(vocabulary)
    for word, ids in zip(words, bpe.WordEncoder(vocabulary).encode(words)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(word, add_special_tokens=False).ids


def test_whole_texts_encode_like_single_words(vocabulary):
    letters = random.Random(9)
    alphabet = [chr(c) for c in [*range(0x20, 0x7F)] * 3 + [*range(0x80, 0x250)]] + list("\n\t\x1c'sΣ東🙂\u0301")
    texts = ["".join(letters.choices(alphabet, k=letters.randint(0, 40))) for _ in range(5_000)]
    texts += [None, "", "  ", "It's <|endoftext|> we'LL", "x" * 5_000, "-" * 50_000]
    library = Tokenizer.from_str(vocabulary)
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(i, "<u4").tolist() for i in bpe.MergingEncoder(vocabulary).encode(texts)] == ids


def test_packing_gives_every_token_one_place(docs, texts, vocabulary):
    encoder = bpe.WordEncoder(vocabulary)
    pieces = packing.pack_documents(docs, vocabulary, length=64).orderBy("sequence_id", "offset").collect()
    places = [row.sequence_id * 64 + row.offset for row in pieces]
    assert places == np.cumsum([0, *(row.length for row in pieces[:-1])]).tolist()  # no gap and no overlap
    found: dict[int, bytes] = {}
    for row in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        assert len(found.get(row.doc_id, b"")) == 4 * row.start
        found[row.doc_id] = found.get(row.doc_id, b"") + row.ids
    assert found == {i: encoder.encode([t])[0] + b"\2\0\0\0" for i, t in texts.items()}


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(4)] * 3), -1).reshape(-1, 3)
    walk = cells[np.argsort(packing.hilbert_keys(cells, 2))]
    assert set(np.abs(np.diff(walk, axis=0)).sum(axis=1)) == {1}


def test_shards_are_contiguous_and_even(docs, texts):
    rows = sharding.balanced_shards(docs.union(docs.limit(1)), 4).orderBy("shard", "slot").collect()
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in rows) and len(rows) == len(texts) + 1
    for shard in {r.shard for r in rows}:
        assert [r.slot for r in rows if r.shard == shard] == list(range(sum(r.shard == shard for r in rows)))
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(4)]
    assert max(abs(s - sum(sizes) / 4) for s in sizes) <= max(r.size for r in rows)


def test_visits_of_fingerprints_are_never_broadcast(spark):
    close = simhash.close_fingerprints(spark.range(3).withColumnRenamed("id", "print"), 4)
    assert "BroadcastHashJoin" not in close._jdf.queryExecution().executedPlan().toString()


def test_close_fingerprints_equal_brute_force(spark):
    rng = random.Random(1)
    prints = {rng.getrandbits(63) for _ in range(300)}
    for p in list(prints):
        for b in rng.sample(range(63), rng.randint(1, 6)):
            p ^= 1 << b
        prints.add(p)
    want = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 4}
    got = simhash.close_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long"), 4)
    assert {(r.a, r.b) for r in got.collect()} == want and want


def test_near_duplicates_name_the_smallest_id(docs, texts):
    groups = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups.keys() == texts.keys()
    assert [groups[i].component_id for i in (30, 31, 32)] == [30] * 3 and groups[30].fingerprint == 0
    assert groups[35].component_id == groups[36].component_id == 3


def test_one_row_of_each_group_of_near_copies_stays(spark, texts):
    a, b, c, d = (texts[i] for i in (10, 11, 12, 13))
    rows = [(7, a), (7, a), (9, a), (7, b), (4, c), (9, c), (9, d), (None, d), (None, b), (None, PASSAGE), (None, PASSAGE)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(7, a), (7, b), (4, c), (9, d), (None, PASSAGE)], key=str)


def test_suffix_array_equals_sorting():
    rng = np.random.default_rng(2)
    for n in range(60):
        letters = rng.integers(1, 4, n)
        assert suffix_array(letters).tolist() == sorted(range(n), key=lambda i: letters[i:].tolist())


@pytest.mark.parametrize("common", [5000, 1])
def test_repeats_equal_brute_force(docs, texts, monkeypatch, common):
    monkeypatch.setattr(repeats, "_COMMON", common)
    first: dict[bytes, int] = {}
    rows = {r.doc_id: r for r in repeats.without_repeats(docs, 50).collect()}
    for i, text in texts.items():
        data = (text or "").encode()
        covered = np.zeros(len(data), bool)
        for a in range(len(data) - 49):
            if first.setdefault(data[a : a + 50], i) < i:
                covered[a : a + 50] = True
        assert rows[i].kept == np.frombuffer(data, np.uint8)[~covered].tobytes()
        assert sum(s.end - s.start for s in rows[i].removed) == covered.sum()
    assert PASSAGE.encode() not in rows[40].kept and PASSAGE.encode() in rows[39].kept


@pytest.mark.parametrize("longest", [1 << 20, 50])
def test_strings_of_one_phrase_are_compared_alike(monkeypatch, longest):
    monkeypatch.setattr(repeats, "LONGEST", longest)
    rng = random.Random(3)
    stretches = sorted({"".join(rng.choices("ab", k=rng.randint(5, 12))).encode() for _ in range(60)})
    doc = np.array([rng.randrange(20) for _ in stretches])
    found = repeats._repeated_strings(np.zeros(len(doc), np.uint64), doc, stretches, 5)
    for d, text, repeated in zip(doc, stretches, found):
        for at, is_repeated in enumerate(repeated):
            assert is_repeated == any(text[at : at + 5] in t for t, other in zip(stretches, doc) if other < d)


def test_language_model_sums_to_one_and_beats_counts(docs, texts):
    model = language_model.count_pairs(docs)
    scorer = language_model.TextScorer(model)
    vocabulary = np.unique(np.concatenate([language_model.word_hashes(language_model.words(t)) for t in texts.values()] + [[language_model._END]]).astype(np.uint64))
    every = np.append(vocabulary, np.uint64(12345))  # and one unknown word
    assert len(vocabulary) == model.vocabulary
    alone = scorer.words(every)[1]
    assert alone.sum() == pytest.approx(1)
    for before in (language_model._START, language_model.word_hashes([b"passage"])[0]):
        assert scorer.pairs(np.full(len(every), before), every, alone).sum() == pytest.approx(1)
    rows = {r.doc_id: r for r in language_model.score_texts(docs, model).collect()}
    assert rows[30].n_tokens == rows[31].n_tokens == 1 and rows[30].score == rows[31].score
    assert sum(r.score for r in rows.values()) > sum(r.base_score for r in rows.values())


def test_toxicity_finds_held_out_texts(spark):
    # Made-up texts; "foul" stands for an insult.
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    rows = [(i, " ".join([word() for _ in range(20)] + ["foul"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = toxicity.fit_toxicity(docs.where("doc_id < 300"), docs.select("doc_id", "toxic").where("doc_id < 300"))
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, weights).collect()}
    assert all((scores[i] >= 0.3) == bool(t) for i, _, t in rows if i >= 300)
    assert toxicity.without_toxic(docs, weights).where("toxic = 1").count() == 0


def test_urls_follow_the_longest_rule_then_the_model(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = ["http://A.Example.net/en/1?x", "http://example.net", "https://x.net/a", None, "no scheme", "http://spam.org/buy", "http://good.org/read"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = [(f"{n}.org", f"/{p}/{i}", b) for i in range(60) for n, p, b in (("spam", "buy", 1), ("good", "read", 0))]
    weights = url_filter.fit_url_filter(spark.createDataFrame(labelled, "host string, path string, blocked int"))
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, weights).orderBy("page_id").collect()]
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[1][:3] == ("example.net", "", None) and got[2][2:] == ("net/", "block")
    assert got[3][:3] == got[4][:3] == ("", "", None)
    assert got[5][3] == "block" and got[6][3] == "allow"


def test_vector_searches_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.integers(-20, 20, 16).tolist() for i in range(900)} | {i: [3] * 16 for i in range(900, 960)}  # many copies
    whole = spark.createDataFrame(list(vectors.items()), "id long, vector array<long>")
    real = whole.selectExpr("id", "cast(vector as array<double>) vector")
    want = []
    for q in range(0, 960, 50):
        products = {i: sum(x * y for x, y in zip(vectors[q], v)) for i, v in vectors.items() if i != q}
        want += [(q, i, products[i]) for i in sorted(products, key=lambda i: (-products[i], i))[:5]]
    exact = exact_search.exact_top_k(whole.where("id % 50 = 0"), whole, 5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.id, r.score) for r in exact] == want
    trees = nearest.nearest_vectors(real.where("id % 50 = 0"), real, 5, slack=1).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.score) for r in trees] == [(q, score) for q, _, score in want]
    assert [r.id for r in trees if r.query_id == 900] == [i for q, i, _ in want if q == 900]  # copies, smallest ids first


def test_vector_searches_list_an_id_once(spark):
    rng = np.random.default_rng(4)
    rows = [(i % 200, rng.integers(-20, 20, 16).tolist()) for i in range(500)]  # up to three vectors an id
    rows += rows[:150] * 3 + [(7, [9] * 16)] * 20
    best: dict[tuple[int, int], int] = {}
    for q, a in rows:
        for i, b in rows if q % 50 in (0, 7) else []:
            if i != q:
                best[q, i] = max(best.get((q, i), -(10**9)), sum(x * y for x, y in zip(a, b)))
    want = [(q, i, best[q, i]) for q in sorted({q for q, _ in best}) for i in sorted((i for p, i in best if p == q), key=lambda i: (-best[q, i], i))[:5]]
    whole = spark.createDataFrame(rows, "id long, vector array<long>")
    real = whole.selectExpr("id", "cast(vector as array<double>) vector")
    exact = exact_search.exact_top_k(whole.where("id % 50 in (0, 7)"), whole, 5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.id, r.score) for r in exact] == want
    trees = nearest.nearest_vectors(real.where("id % 50 in (0, 7)"), real, 5, slack=1).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.score) for r in trees] == [(q, score) for q, _, score in want]


def test_finer_bounds_skip_what_coarser_ones_rule_out():
    rows = np.random.default_rng(6).integers(-5, 5, (1000, 16))
    rows[::2] += 40  # only these can score high
    coarse, fine = (exact_search._statistics(rows, s) for s in (4, 8))
    read: set[int] = set()

    class Recorded:
        def take(self, numbers, axis):
            read.update(numbers.tolist())
            return fine.take(numbers, axis)

    found, scores = exact_search._best(rows[0], rows, [(coarse[0], coarse), (fine[0], Recorded())], 100, 1e-6)
    assert read and read <= set(range(0, 1000, 2))
    assert sorted(scores)[-100:] == sorted(rows @ rows[0])[-100:] and (rows[found] @ rows[0] == scores).all()


def test_empty_tables_give_empty_results(spark, vocabulary):
    none = spark.createDataFrame([], SCHEMA)
    vectors = spark.createDataFrame([], "id long, vector array<long>")
    model = language_model.count_pairs(none)
    weights = toxicity.fit_toxicity(none, spark.createDataFrame([], "doc_id long, toxic int"))
    for found in (
        bpe.encode_documents(none, vocabulary),
        packing.pack_documents(none, vocabulary),
        sharding.balanced_shards(none, 8),
        simhash.near_duplicate_groups(none),
        repeats.without_repeats(none),
        language_model.score_texts(none, model),
        toxicity.toxicity_scores(none, weights),
        exact_search.exact_top_k(vectors, vectors, 5),
        nearest.nearest_vectors(vectors, vectors, 5),
    ):
        assert found.count() == 0


def test_rows_for_one_shard_travel_compressed_together():
    rng = np.random.default_rng(5)
    text = rng.choice([b"river", b"stone", b"window", b"garden", b"letter"], (4000, 12))
    batch = pa.RecordBatch.from_arrays([pa.array(range(4000)), pa.array([b" ".join(t) for t in text])], ["id", "stretch"])
    packs = list(repeats._packs(iter([(batch, np.arange(4000) % 3)] * 2)))
    assert [p.num_rows for p in packs] == [3] and packs[0].nbytes < batch.nbytes
    for shard, _, rows in zip(*packs[0].columns):
        assert repeats._unpacked(rows)["id"].to_pylist() == [*range(shard.as_py(), 4000, 3)] * 2
