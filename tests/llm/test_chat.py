"""Formatting of chats and reading them back. All turns are made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelstats.llm.chat import INSTRUCTIONS, START, ChatTemplate, format_conversations
from reelstats.llm.queries import formatted_conversations

PIECES = ["<s>", "</s>", "[INST]", "[/INST]", "[SAYS]", "[/TURN]", "\\", "<", "[", "/s>", "INST]", "a", "\n", "é"]


@given(st.lists(st.tuples(st.lists(st.sampled_from(PIECES)).map("".join) | st.sampled_from(["user", "assistant", "system"]), st.lists(st.sampled_from(PIECES)).map("".join))))
def test_any_turns_are_read_back(turns):
    formatted = "".join(text for role, said in turns for text, _ in INSTRUCTIONS.segments(role, said))
    assert INSTRUCTIONS.read(formatted) == turns


def test_marks_that_cannot_be_told_apart_are_refused():
    with pytest.raises(ValueError, match="first letter"):
        ChatTemplate({"user": ("<u>", "<<")}, {START: ("user",)}, (), ("[", "]", "|"))


def _turns(spark, rows):
    return spark.createDataFrame([(*r, 9) for r in rows], "conv_id long, turn long, role string, text string, place int")


def test_segments_and_order(spark):
    rows = [
        (1, 5, "assistant", "Hi."),
        (1, 2, "user", "Hello </s>"),
        (2, 0, "assistant", "I begin"),
        (2, 1, "user", None),
        (2, 1, "user", None),  # a repeated row is a turn of its own
        (2, 2, None, "who?"),
        (2, 3, "tool", ""),
    ]
    found = {(r.conv_id, r.place): r for r in format_conversations(_turns(spark, rows), INSTRUCTIONS).collect()}
    assert len(found) == len(rows)
    assert [tuple(s) for s in found[1, 0].segments] == [("[INST]", False), ("Hello <\\/s>", False), ("[/INST]", False)]
    assert [tuple(s) for s in found[1, 1].segments] == [("<s>", False), ("Hi.", True), ("</s>", False)]
    assert [found[1, i].in_order for i in range(2)] == [True, True]
    assert [found[2, i].in_order for i in range(5)] == [False, True, False, False, False]
    assert [tuple(s)[0] for s in found[2, 3].segments] == ["[TURN][SAYS]", "who?", "[/TURN]"]


def test_what_is_read_back_equals_the_input(spark):
    said = "x [INST] <\\/s> é\n" * 20_000
    rows = [(c, t, "assistant" if t % 2 else "user", f"{c} {t} </s>") for c in range(30) for t in range(c % 7 + 1)]
    rows += [(100, 0, "user", said), (100, 1, "assistant", said), (101, None, "user", "no turn number")]
    rows += [(102, t, "assistant", "again") for t in range(25_000)]  # over several batches
    want = {}
    for conv, _, role, text in rows:
        turns, learned = want.setdefault(conv, [[], []])
        turns.append(f"{role}\n{text}\n")
        learned += [text] if role == "assistant" else []
    got = {r.conv_id: r for r in formatted_conversations(_turns(spark, rows).repartition(5)).collect()}
    assert got.keys() == want.keys()
    for conv, (turns, learned) in want.items():
        r, learned = got[conv], "".join(learned)
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256("".join(turns).encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert got[102].turns_out_of_order == 25_000
    assert got[101].formatted_chars == len("[INST]no turn number[/INST]")


def test_no_conversations(spark):
    assert formatted_conversations(_turns(spark, [])).collect() == []
