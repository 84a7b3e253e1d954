import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from quillgrid.llm.chat import CHAT_TEMPLATE, MARKS, conversation_digests, format_conversations, guard, read_turns, unguard
from quillgrid.llm.templates import Template, TemplateError

# Turns made up for the test, full of the template's own marks
PIECES = st.sampled_from([*MARKS, *(m[1:] for m in MARKS), "[", "<", "\\", " ", "\n", "é", "ok", "{{ x }}", "{%"])
TEXTS = st.lists(PIECES, max_size=8).map("".join)
TURNS = st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "[ROLE]", "a\nb"]), TEXTS), max_size=5)


@given(TURNS)
def test_any_turns_are_read_back(turns):
    out = Template(CHAT_TEMPLATE, {"guard": guard}).render({"turns": [{"role": r, "text": t} for r, t in turns]})
    text = "".join(out.pieces)
    assert read_turns(text) == turns
    assert [unguard(text[a:b]) for a, b in out.spans] == [t for r, t in turns if r == "assistant"]


def test_conversations(spark):
    rows = [
        (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", None),
        (2, 0, None, "x"), (2, 0, None, "x"), (None, 5, "assistant", "é" * 50_000),
    ]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, turns int")
    found = {r.conv_id: r for r in conversation_digests(turns).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    said = "</s>[INST] ok [/INST]"
    assert found[1].n_turns == 3 and found[1].turns_sha256 == sha(f"user\n{said}\nassistant\n{said}\nassistant\n\n")
    assert found[1].loss_chars == len(said) and found[1].loss_sha256 == sha(said)
    assert found[2].turns_sha256 == sha("\nx\n\nx\n") and found[2].loss_chars == 0
    assert found[None].loss_chars == 50_000
    for r in format_conversations(turns).collect():
        assert found[r.conv_id].formatted_chars == len(r.text)
    assert conversation_digests(turns.limit(0)).count() == 0


@pytest.mark.parametrize("source,text", [
    ("a {{ x }} b", "a 5 b"),
    ("{{ 'a' + 'b' | up }}{{ none }}{{ 1 + 2 }}{{ x + 1 }}{{ 'n' + x }}", "aB36n5"),
    ("{% for i in items %}{{ loop.index }}{{ i.n }}{% if not loop.last %}, {% endif %}{% endfor %}", "1a, 2b"),
    ("{% if x == 5 and (y or items[1]['n'] != 'b') %}1{% elif x %}2{% else %}3{% endif %}", "2"),
    ("{% if false %}{{ x }}{% else %}c{% endif %}", "c"),
    ("{% set z = x + 1 %} {{- z -}} \n!", "6!"),
    ("{{ x.__class__ }}{{ items.__len__ }}{{ missing.a['b'] }}{{ items[9] }}", ""),
    (r"{{ 'it\'s\n' }}", "it's\n"),
])
def test_language(source, text):
    out = Template(source, {"up": str.upper}).render({"x": 5, "items": [{"n": "a"}, {"n": "b"}]})
    assert "".join(out.pieces) == text


@pytest.mark.parametrize("source", [
    "{% if x %}", "{% endif %}", "{% for x %}{% endfor %}", "{{ x | missing }}", "{{ open('f') }}", "{{ }}", "{{ a b }}", "{{ ) }}", "{% import os %}", "{{ a. }}", "{% set 1 = 2 %}", "{{ @ }}",
])
def test_mistakes_are_reported(source):
    with pytest.raises(TemplateError):
        Template(source)


def test_constant_parts_become_one_text():
    written = []
    template = Template("a{{ 'b' + 'c' }}{% if true %}d{% endif %}{{ 1 + 1 }}")
    out = template.render({})
    written.extend(out.pieces)
    assert "".join(written) == "abcd2" and written[0] == "abc"
