"""Chat templates, escaping and the loss mask."""

import os
import random
from hashlib import sha256

import pytest

from placeweave.llm.chat import CONTROL, TEMPLATE, escape, format_conversations, read_turns, unescape
from placeweave.llm.chat_template import Choose, TemplateError, TemplateParser, compile_template, fold_all, functions
from placeweave.llm.queries import formatted_conversations


def test_language():
    source = (
        "{% set a = 1 + 2 %}{{ a }}{% if not (1 == 2) and true %}x{% else %}y{% endif %}"
        "{% for m in items %}{{ m.k | up }}{% if not loop.last %}, {% endif %}{% endfor %}{{ m.no.such }}"
        "{% if b %}B{% elif c == 'd' %}{% generation %}C{% endgeneration %}{% else %}D{% endif %}"
    )
    render = compile_template(source, {"up": lambda x: str(x).upper()})
    assert render({"items": [{"k": 1}, {"k": "b"}], "c": "d"}) == ("3x1, BC", [(6, 7)])
    assert render({"b": 1})[0] == "3xB"


def test_constants_fold():
    nodes = fold_all(TemplateParser("a{% if 1 == 1 %}b{{ 'c' + \"d\" }}{% endif %}e", {}).block()[0], functions({}))
    assert len(nodes) == 1 and nodes[0].value.value == "abcde"
    assert not any(isinstance(n, Choose) for n in nodes)


@pytest.mark.parametrize("source", [
    "{% if a %}", "{% for x %}{% endfor %}", "{{ a.b() }}", "{{ a | nothing }}", "{{ a b }}", "{% include 'x' %}", "{{ a[0] }}", "{{ }}",
])
def test_refuses_what_it_does_not_know(source):
    with pytest.raises(TemplateError):
        compile_template(source, {})


def test_no_way_to_python_objects():
    assert compile_template("{{ a.__class__ }}", {})({"a": "text"})[0] == ""


def made_up_turns(seed):
    """Turns made up for the test, full of control strings."""
    draw = random.Random(seed)
    parts = [*CONTROL, "<", "|", "\\", "turn|>", "<|end|>\n", "<|text|>", "a", "\n", "<s", ">", "é"]
    text = lambda: "".join(draw.choice(parts) for _ in range(draw.randint(0, 9)))
    return [(i // 5, i % 5, draw.choice(["user", "assistant", "system", None, text()]), text()) for i in range(600)]


def test_round_trip(spark):
    turns = made_up_turns(1)
    schema = "conv_id long, turn long, role string, text string"
    for conv_id, formatted, spans in format_conversations(spark.createDataFrame(turns, schema)).collect():
        own = [(r or "", t) for c, _, r, t in turns if c == conv_id]
        assert read_turns(formatted) == own
        assert "".join(unescape(formatted[b:e]) for b, e in spans) == "".join(t for r, t in own if r == "assistant")
        assert not any(c in escape(t) for _, t in own for c in CONTROL)


def test_odd_tables(spark, data_root, sf_small):
    for folder in (sf_small, os.path.join(data_root, "odd")):
        turns = spark.read.parquet(f"{folder}/conversations.parquet")
        own = {}
        for r in sorted(turns.collect(), key=lambda r: (r.turn is not None, r.turn or 0, r.role is not None, r.role or "", r.text is not None, r.text or "")):
            own.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
        got = formatted_conversations(turns.withColumn("formatted", turns.text)).collect()
        assert len(got) == len(own)
        for r in got:
            learned = "".join(t for role, t in own[r.conv_id] if role == "assistant")
            assert r.n_turns == len(own[r.conv_id])
            assert r.turns_sha256 == sha256("".join(f"{a}\n{b}\n" for a, b in own[r.conv_id]).encode()).hexdigest()
            assert (r.loss_chars, r.loss_sha256) == (len(learned), sha256(learned.encode()).hexdigest())
    assert format_conversations(turns.limit(0)).count() == 0
    assert TEMPLATE.count("generation") == 2
