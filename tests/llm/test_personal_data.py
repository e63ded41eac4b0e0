"""Personal data, plain and disguised. All identifiers here are made up for the test."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadline.llm.personal_data import DISGUISED, find_spans, may_be_disguised, passes_luhn, redact
from loadline.llm.queries import personal_data_in_documents
from tests.conftest import data_root

PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and passes_luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def plain_spans(text):
    return [(k, *m.span()) for k, (p, ok) in PATTERNS.items() for m in re.finditer(p, text or "") if ok(m[0])]


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="a.@-+ 0125(é", max_size=60))
def test_plain_spans_equal_the_patterns(text):
    assert [x[:3] for x in find_spans(text) if x[3]] == plain_spans(text)


@pytest.mark.parametrize(
    ("text", "kind", "disguise"),
    [
        ("Write to jane.doe (at) example (dot) com today", "email", "jane.doe (at) example (dot) com"),
        ("Write to jane at mail dot example dot com.", "email", "jane at mail dot example dot com"),
        ("é jаne@exаmple.com", "email", "jаne@exаmple.com"),
        ("call plus one five five five zero one zero zero one two three", "phone", "plus one five five five zero one zero zero one two three"),
        ("host one nine two dot one six eight dot zero dot one up", "ip", "one nine two dot one six eight dot zero dot one"),
        ("card ４１１１ １１１１ １１１１ １１１１ !", "card", "４１１１ １１１１ １１１１ １１１１"),
        ("call +1-415-five-267-1234 now", "phone", "+1-415-five-267-1234"),
        ("card 4111 1111 1111 111 one", "card", "4111 1111 1111 111 one"),
        ("call +1-415-fıve-267-1234 now", "phone", "+1-415-fıve-267-1234"),
    ],
)
def test_disguises_map_back_to_the_source(text, kind, disguise):
    found = [x for x in find_spans(text) if x[0] == kind]
    covered = set().union(*(range(a, b) for _, a, b, _ in found))
    start = text.index(disguise)
    assert covered == set(range(start, start + len(disguise)))
    assert disguise not in redact(text)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["one", "Five", "plus", "dot", "AT", "@", ".", "(", ")", "[", "]", " ", "-", "7", "x"]), max_size=8).map("".join))
def test_every_disguise_has_a_sign(text):
    assert may_be_disguised(text) or not DISGUISED.search(text)


@pytest.mark.parametrize("text", [None, "", "At the dot of ten we met at home.", "One two three, four at a time.", "Привет, как дела?", "1" * 100_000, "a" * 100_000, " " * 100_000, "[" * 50_000])
def test_clean_texts_stay(text):
    assert find_spans(text) == []
    assert redact(text) == text


def test_query_counts_plain_matches(spark):
    folder = str(data_root() / "odd")
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    total = 0
    for row in personal_data_in_documents(spark, folder).collect():
        want = plain_spans(texts[row.doc_id])
        total += len(want)
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(x[0] == k for x in want) for k in PATTERNS]
        assert set(joined.split(",")) <= set(row.spans.split(","))
    assert total
