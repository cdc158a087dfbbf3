"""Token alignment against a plain comparison of running byte offsets, on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelstats.llm import queries
from reelstats.llm.alignment import common_ends
from reelstats.llm.bpe import byte_letters

TEXTS = {
    1: "The quick brown fox jumps over the lazy dog.",
    2: "The quick brown fox jumps over the lazy dog.",
    3: None,
    4: "",
    5: "   several   spaces\n\n\tand tabs  ",
    6: "naïve café 東京 🙂 ▁ a word mark",  # one library spells the mark as a space
    7: "naïve café 東京 🙂 d'été",
    8: "=" * 3000 + " " * 700 + "x",
    9: "</s> <|endoftext|> <0x41> [INST]",
    10: "unbreakablewordwithoutanyspace" * 400,
    11: " ",
}


def _plain(texts: dict[int, str | None]) -> dict[int, tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = {c: i for i, c in enumerate(byte_letters())}

    def piece(i: int) -> bytes:
        p = second.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()

    groups, documents = {}, Counter()
    for key, text in texts.items():
        found = groups[key] = []
        if not text:
            continue
        a = first.encode(" " + text, add_special_tokens=False).ids
        b = second.encode(text)
        sides = [[(i, bytes(letters[c] for c in first.id_to_token(i))) for i in a], [(i, piece(i)) for i in b]]
        if any(b"".join(s for _, s in side) != (" " + text).encode() for side in sides):
            continue
        own, ends = ([], []), [0, 0]
        while sides[0] or sides[1]:
            side = 0 if ends[0] <= ends[1] and sides[0] else 1
            i, spelled = sides[side].pop(0)
            own[side].append(i)
            ends[side] += len(spelled)
            if ends[0] == ends[1]:
                found.append(own)
                own = ([], [])
        documents.update({(x, y) for xs, ys in found for x in xs for y in ys})
    best = Counter()
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    out = {}
    for key, found in groups.items():
        links = [(x, y) for xs, ys in found for x in xs for y in ys]
        text = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in found)
        out[key] = (
            sum(len(xs) for xs, _ in found),
            sum(len(ys) for _, ys in found),
            len(found),
            len(links),
            sum(documents[link] == best[link[0]] for link in links),
            sum(documents[link] for link in links),
            hashlib.sha256(text.encode()).hexdigest() if found else "",
        )
    return out


def _aligned(spark, folder: str, texts: list[tuple]) -> list:
    rows = spark.createDataFrame([(*t, "x", 5) for t in texts], "doc_id long, text string, run string, at long")
    rows.repartition(3).write.parquet(f"{folder}/documents.parquet")
    return queries.aligned_tokens(spark, folder).collect()


def test_equals_a_plain_alignment(spark, scratch):
    # The columns run and at clash with names used inside.
    got = {r.doc_id: tuple(r)[1:] for r in _aligned(spark, scratch, list(TEXTS.items()))}
    assert got == _plain(TEXTS)
    assert got[3] == got[4] == got[6] == (0, 0, 0, 0, 0, 0, "")


def test_repeated_and_missing_ids_count_as_documents(spark, scratch):
    text = "the same words"
    rows = _aligned(spark, scratch, [(1, text), (1, text), (None, text)])
    want = _plain({1: text, 2: text, 3: text})[1]
    assert [tuple(r)[1:] for r in rows] == [want] * 3
    assert sorted(r.doc_id or 0 for r in rows) == [0, 1, 1]


def test_no_documents(spark, scratch):
    assert _aligned(spark, scratch, []) == []


@pytest.mark.parametrize("a, b, at", [([1, 4, 6], [4, 5, 6], ([1, 2], [0, 2])), ([3], [3], ([0], [0])), ([], [], ([], []))])
def test_common_ends(a, b, at):
    assert tuple(x.tolist() for x in common_ends(a, b)) == at
