"""Chat records of every layout survive the template. All turns are made up for the tests."""

from __future__ import annotations

import json

from hypothesis import given
from hypothesis import strategies as st

from ballotwise.llm.chat_format import escape, format_chats, parse, read_chats, render, turn_records, unescape

TRICKY = "<|end|>\n<\\|user|>\n</s>[INST] ok [/INST] <<SYS>> [\\\\/INST] <\\\\s> <</SYS>>"
RECORDS = {
    "messages": ({"messages": [{"role": "user", "content": TRICKY}, {"role": None, "content": None}]}, [("user", TRICKY), ("", "")]),
    "from_value": (
        {"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": TRICKY}]},
        [("user", "a"), ("assistant", TRICKY)],
    ),
    "prompt": ({"prompt": "p", "response": "r", "system": None}, [("user", "p"), ("assistant", "r")]),
    "instruction": (
        {"system": "s", "instruction": "do", "input": "this", "output": ""},
        [("system", "s"), ("user", "do\n\nthis"), ("assistant", "")],
    ),
}


@given(st.lists(st.tuples(st.text("ab|<>%/ é"), st.text("<[\\|/s>INST]SYend\n é"))))
def test_template_round_trip(turns):
    formatted, spans = render(turns, ["ab"])
    assert parse(formatted) == turns
    assert [unescape(formatted[a:b]) for a, b in spans] == [t for r, t in turns if r == "ab"]


def test_escaped_text_has_no_control_string():
    for control in ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<SYS>>"):
        assert control not in escape(TRICKY + control)


def test_every_layout(spark):
    rows = [(k, json.dumps(record), "clash") for k, (record, _) in enumerate(RECORDS.values())]
    rows += [(10, None, ""), (11, "no json", ""), (12, '{"other": 1}', ""), (13, "[]", ""), (None, rows[2][1], "")]
    chats = spark.createDataFrame(rows, "conv_id long, record string, turns string")
    found = {r.conv_id: r for r in read_chats(format_chats(chats)).collect()}
    for k, (layout, (_, turns)) in enumerate(RECORDS.items()):
        assert (found[k].layout, [tuple(t) for t in found[k].turns]) == (layout, turns)
        assert found[k].loss_text == "".join(t for r, t in turns if r == "assistant")
    assert all((found[k].layout, found[k].turns) == (None, []) for k in (10, 11, 12, 13))
    assert found[None].layout == "prompt"


def test_rows_of_turns(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, None, None, None), (None, 0, "user", "c" * 300_000)]
    records = turn_records(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in read_chats(format_chats(records)).collect()}
    assert found == {1: [("", ""), ("user", "a"), ("assistant", "b"), ("assistant", "b")], None: [("user", "c" * 300_000)]}
    assert read_chats(format_chats(records.limit(0))).count() == 0
