"""The corpus queries against plain versions, on tables made up for the test with odd rows among them."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from reelstats.llm import queries

PASSAGE = "a made-up passage of several plain words which more than one of the texts repeat"


def _texts() -> dict[int, str | None]:
    r = random.Random(11)
    vocabulary = ["".join(r.choices("abcdefghijé", k=r.randint(2, 8))) for _ in range(400)]
    prose = [" ".join(r.choices(vocabulary, [1 / (i + 1) for i in range(400)], k=r.randint(1, 80))) for _ in range(90)]
    odd = [None, "", " \n\t", "One", prose[3], prose[3].upper().replace("É", "é"), f"{prose[4]} {PASSAGE} x", f"{PASSAGE} {prose[5]}", "<|endoftext|> 12€\x0b\u00a0é 東京 🙂"]
    rare = [f"w{int(r.paretovariate(0.5))}" for _ in range(4_000)]
    return dict(enumerate([*prose, *odd, " ".join(r.choices(vocabulary, k=40_000) + rare)]))  # the last one is very long


def _urls() -> list[str | None]:
    hosts = ["Shop.NET", "example.net", "a.example.net", "example.com", "notexample.com", "news.org", "internet", "spam.info"]
    paths = ["", "/", "/en/", "/en/x?y=/de/", "/de/", "/de", "/fr/a#b", "?q=/en/", "#/fr/"]
    return [f"https://{h}{p}" for h in hosts for p in paths] + [None, "", "example.net/en/", "://", "a://b://c"]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return _texts()


@pytest.fixture(scope="module")
def vectors() -> dict[int, list | None]:
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 32))
    found: dict[int, list | None] = {i: (centres[i % 12] + 0.4 * rng.normal(size=32)).astype(np.float32).tolist() for i in range(1200)}
    odd = {40: None, 41: [], 100: [None] + [0.5] * 31, 101: [math.nan] * 32, 102: [math.inf] * 32, 120: [0.0] * 32}
    return found | odd | dict.fromkeys(range(1200, 1260), found[7])


@pytest.fixture(scope="module")
def base(spark, texts, vectors, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "documents": ([(i, t, i) for i, t in texts.items()], "doc_id long, text string, score long"),  # the last name clashes
        "labels": ([(i, 1, int(i % 3 == 0)) for i in range(0, 90, 2)] + [(None, None, None)], "doc_id long, quality int, toxic int"),
        "embeddings": (list(vectors.items()), "vec_id long, embedding array<float>"),
        "pages": (list(enumerate(_urls())), "page_id long, url string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _kept_out(i: int, folds: int) -> bool:
    return zlib.crc32(str(i).encode()) % folds == 2


def _words(text: str | None) -> list[str]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def _off(counts: list[int]) -> list[float]:
    n = [counts.count(i) for i in range(5)]
    y = n[1] / (n[1] + 2 * n[2])
    return [0.0] + [i - (i + 1) * y * n[i + 1] / n[i] for i in (1, 2, 3)]


def test_scores_equal_a_plain_kneser_ney_model(spark, base, texts):
    lines = {i: ["<start>", *_words(t), "<end>"] for i, t in texts.items()}
    training = [line for i, line in lines.items() if not _kept_out(i, 7)]
    tokens = Counter(w for line in training for w in line[1:])
    pairs = Counter(p for line in training for p in zip(line, line[1:]))
    uses, after, followers = Counter(w for _, w in pairs), Counter(), {}
    for (v, w), n in pairs.items():
        after[v] += n
        followers.setdefault(v, []).append(min(n, 3))
    pair_off, word_off = _off(list(pairs.values())), _off(list(uses.values()))
    even = sum(word_off[min(n, 3)] for n in uses.values()) / len(pairs) / (len(tokens) + 1)
    left = {v: sum(pair_off[n] for n in found) for v, found in followers.items()}

    def chance(v: str, w: str) -> float:
        alone = (uses[w] - word_off[min(uses[w], 3)]) / len(pairs) + even
        return (pairs[v, w] - pair_off[min(pairs[v, w], 3)] + left[v] * alone) / after[v] if after[v] else alone

    rows = {r.doc_id: r for r in queries.scored_documents(spark, base).collect()}
    assert rows.keys() == texts.keys()
    total, kinds = sum(tokens.values()), len(tokens)
    for i, line in lines.items():
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (_kept_out(i, 7), len(line) - 1, sum(w in tokens for w in line[1:]), total)
        assert r.base_score == pytest.approx(sum(math.log10((tokens[w] + 1) / (total + kinds + 1)) for w in line[1:]))
        assert r.score == pytest.approx(sum(math.log10(chance(v, w)) for v, w in zip(line, line[1:])))


def test_removed_passages_equal_brute_force(spark, base, texts):
    rows = {r.doc_id: r for r in queries.repeated_passages(spark, base).collect()}
    first: dict[bytes, int] = {}
    for i, text in texts.items():
        data = (text or "").encode()
        covered = np.zeros(len(data) + 1, bool)
        for a in range(len(data) - 49):
            if first.setdefault(data[a : a + 50], i) < i:
                covered[a : a + 50] = True
        spans = int((covered[1:] < covered[:-1]).sum())
        kept = bytes(b for b, c in zip(data, covered) if not c)
        assert tuple(rows[i]) == (i, len(data), covered.sum(), spans, hashlib.sha256(kept).hexdigest())
    assert sum(r.n_removed > 0 for r in rows.values()) >= 2


def test_shards_hold_every_document_in_even_runs(spark, base, texts):
    rows = sorted(queries.balanced_shards(spark, base).collect(), key=lambda r: (r.shard, r.slot))
    data = {i: (t or "").encode() for i, t in texts.items()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(d) + 1, zlib.crc32(d)) for i, d in data.items()}
    assert len(rows) == len(texts) and {(r.law, r.grown_shard) for r in rows} == {("bytes", None)}
    slots = Counter()
    for r in rows:
        assert 0 <= r.shard < 8 and r.slot == slots[r.shard]
        slots[r.shard] += 1
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(8)]
    assert max(abs(s - sum(sizes) / 8) for s in sizes) <= max(r.size for r in rows)


def test_near_duplicates_equal_brute_force(spark, base, texts):
    prints = {}
    for i, text in texts.items():
        own = _words(text)
        shingles = [" ".join(own[a : a + 4]) for a in range(max(1, len(own) - 3))] if own else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in texts}
    for _ in texts:
        group = {i: min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 4) for i in texts}
    rows = queries.near_duplicates(spark, base).collect()
    assert sorted(map(tuple, rows)) == [(i, f"{prints[i]:016x}", group[i]) for i in texts]
    assert group[94] == group[95] == 3


def test_toxicity_is_judged_without_held_out_labels(spark, base, texts):
    rows = {r.doc_id: r for r in queries.toxic_documents(spark, base).collect()}
    assert rows.keys() == texts.keys()
    for i, r in rows.items():
        assert r.held_out == _kept_out(i, 4) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
    # Other labels on held-out rows change nothing.
    changed = os.path.join(base, "other-labels")
    for name in ("documents", "labels"):
        table = spark.read.parquet(f"{base}/{name}.parquet")
        if name == "labels":
            table = table.selectExpr("doc_id", "quality", "if(crc32(cast(cast(doc_id as string) as binary)) % 4 = 2, 1 - toxic, toxic) toxic")
        table.write.parquet(f"{changed}/{name}.parquet")
    again = {r.doc_id: r.score for r in queries.toxic_documents(spark, changed).collect()}
    assert again == pytest.approx({i: r.score for i, r in rows.items()}, abs=1e-6)


def _ranked(vectors: dict[int, np.ndarray], every: int, k: int) -> dict[int, list[tuple[int, float]]]:
    ids = np.array(sorted(vectors))
    rows = np.stack([vectors[i] for i in ids.tolist()])
    found = {}
    for q in ids[ids % every == 0].tolist():
        scores = rows @ vectors[q]
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != q][:k]
        found[q] = [(int(ids[j]), scores[j]) for j in order]
    return found


def _usable(vector: list | None) -> bool:
    return bool(vector) and all(x is not None and math.isfinite(x) for x in vector)


def test_highest_products_equal_brute_force(spark, base, vectors):
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in vectors.items() if _usable(v)}
    want = {(q, rank, i, s) for q, found in _ranked(whole, 50, 5).items() for rank, (i, s) in enumerate(found, 1)}
    assert set(map(tuple, queries.highest_products(spark, base).collect())) == want


def test_nearest_vectors_find_nine_of_ten(spark, base, vectors):
    real = {i: np.array(v) for i, v in vectors.items() if _usable(v) and any(v)}
    want, got = _ranked(real, 20, 20), {}
    for r in sorted(queries.nearest_vectors(spark, base).collect()):
        got.setdefault(r.query_id, []).append(r)
    assert got.keys() == want.keys()
    for q, rows in got.items():
        assert [r.rank for r in rows] == list(range(1, 21)) and q not in {r.vec_id for r in rows}
        assert [r.score for r in rows] == pytest.approx([real[q] @ real[r.vec_id] for r in rows])
        assert [(-r.score, r.vec_id) for r in rows] == sorted((-r.score, r.vec_id) for r in rows)
    hits = sum(r.score >= want[q][-1][1] - 1e-9 for q, rows in got.items() for r in rows)
    assert hits >= 0.9 * 20 * len(want)


def test_verdicts_follow_the_longest_rule(spark, base):
    rows = {r.page_id: r for r in queries.judged_urls(spark, base).collect()}
    for i, url in enumerate(_urls()):
        rest = re.split(r"[?#]", url.split("://", 1)[1], maxsplit=1)[0] if url and "://" in url else ""
        host, path = rest.partition("/")[0].lower(), "".join(rest.partition("/")[1:])
        fits = [x for x in queries.URL_RULES if f".{host}".endswith("." + x.partition("/")[0]) and path.startswith("/" + x.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule)
        assert rows[i].verdict == queries.URL_RULES[rule] if rule else rows[i].verdict in ("allow", "block")
    assert len(rows) == len(_urls())


def test_encoding_and_packing_equal_the_library(spark, base, texts):
    library = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    digest = lambda data: hashlib.sha256(data).hexdigest()
    want = {(i, len(x), digest(np.array(x, "<u4").tobytes()), digest(library.decode(x, skip_special_tokens=False).encode())) for i, x in ids.items()}
    assert set(map(tuple, queries.encoded_documents(spark, base).collect())) == want
    pieces = sorted(queries.packed_documents(spark, base).collect(), key=lambda r: (r.doc_id, r.start))
    ends, room = Counter(), {}
    for r in pieces:
        whole = [*ids[r.doc_id], 2]
        assert (r.start, r.doc_tokens) == (ends[r.doc_id], len(whole))
        assert r.ids_crc32 == zlib.crc32(np.array(whole[r.start : r.start + r.length], "<u4").tobytes())
        ends[r.doc_id] += r.length
        room.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ends == {i: len(x) + 1 for i, x in ids.items()}
    for places in room.values():
        filled = 0
        for offset, length in sorted(places):
            assert offset == filled
            filled += length
        assert filled <= 4096
    assert len(room) == -(-sum(ends.values()) // 4096)
