"""Personal data: plain spans against the bare patterns, disguised ones by planted cases (all invented)."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salescope.llm import pii

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, s):
    digits = re.sub("[^0-9]", "", s)
    if kind == "ip":
        return all(int(p) <= 255 for p in s.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def slow_spans(text):
    return [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if valid(k, m[0])]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["a", "b.c", "@", ".", "1", "255", "4111 1111-1111 1111", "+", " ", "-", "(", ")", "_", "é",
                                 "+1 (555) 010-9999", "10.0.0.1", "x@y.z", "256", "\n"]), max_size=14).map("".join))
def test_plain_spans_match_the_patterns(text):
    assert pii.plain_spans(text) == slow_spans(text)


@pytest.mark.parametrize("text, kind, hidden", [
    ("write jo.doe [at] mail (dot) example (dot) com now", "email", "jo.doe [at] mail (dot) example (dot) com"),
    ("ask jo at example dot org, please", "email", "jo at example dot org"),
    ("jо@exаmple.com here", "email", "jо@exаmple.com"),
    ("é jo＠example.com", "email", "jo＠example.com"),
    ("call plus one five five five zero one zero nine nine nine nine!", "phone",
     "plus one five five five zero one zero nine nine nine nine"),
    ("host 10 dot 0 dot 0 dot 1 is up", "ip", "10 dot 0 dot 0 dot 1"),
    ("pay ４１１１ 1111 1111 1111 today", "card", "４１１１ 1111 1111 1111"),
    ("see jo@exam\u200bple.com", "email", "jo@exam\u200bple.com"),
])
def test_disguised_data_maps_back_to_the_source(text, kind, hidden):
    assert [(k, text[a:b]) for k, a, b, disguised in pii.spans(text) if disguised] == [(kind, hidden)]
    assert pii.mask(text) == text.replace(hidden, f"[{kind.upper()}]")


@pytest.mark.parametrize("text", ["We met at noon. One or two dots.", "a look at the dot there", "one two three",
                                  "von zehn at", "", None, "É" * 50, "1" * 200_000, "a@" * 50_000, "+1" + " " * 50_000])
def test_clean_and_odd_texts_have_no_spans(text):
    assert pii.spans(text) == []
    assert pii.mask(text) == text


def test_tables(spark):
    docs = spark.createDataFrame([(1, "mail a@b.cd or +1 555 010 9999", 5), (2, None, 6), (2, "", 6)],
                                 "doc_id long, text string, spans int")
    got = sorted((r.doc_id, [(s.kind, s.start, s.end) for s in r.spans]) for r in pii.personal_data(docs).collect())
    assert got == [(1, [("email", 5, 11), ("phone", 15, 30)]), (2, []), (2, [])]
    assert sorted(str(r.text) for r in pii.masked(docs).collect()) == ["", "None", "mail [EMAIL] or [PHONE]"]
    assert pii.personal_data(docs.limit(0)).count() == 0
