"""Finds of the patterns and of the trained field. All personal data here is made up for the test."""

import pytest
from tests.llm.corpus import frame, prose
from trialscope.llm import personal_data as pd_

FIELD = pd_.default_field()


def named(text):
    base, every = pd_.find([text], FIELD)
    return [(pd_.KINDS[k], text[a:b]) for k, a, b in base[0]], [(pd_.KINDS[k], text[a:b]) for k, a, b in every[0]]


@pytest.mark.parametrize(
    ("text", "want"),
    [
        ("é write to a.b@c.example.com, or +1 (234) 555-7975.", [("email", "a.b@c.example.com"), ("phone", "+1 (234) 555-7975")]),
        ("at 10.0.0.255 and 10.0.0.256", [("ip", "10.0.0.255")]),
        ("card 4111 1111-1111 1111 ok, not 4111111111111112", [("card", "4111 1111-1111 1111")]),
        ("x@y and +1 2", []),
        ("1.2.3.4.5.6.7.8", [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]),
    ],
)
def test_patterns(text, want):
    base, every = named(text)
    assert base == want and set(base) <= set(every)


def test_field_adds_other_forms():
    assert ("phone", "(212) 555-0133") in named("please dial (212) 555-0133 before noon")[1]
    assert ("card", "5105.1051.0510.5100") in named("old card 5105.1051.0510.5100 was lost")[1]


@pytest.mark.parametrize("text", ["released in 2004, version 3.0", "token = 9f86d081884c7d659a2f", prose(1, 500), "from 1914-1918 on page 7", "", "12 of 40"])
def test_clean_text_has_no_finds(text):
    assert named(text) == ([], [])


def test_viterbi_finds_the_best_of_all_labellings():
    import itertools

    import numpy as np

    rng = np.random.default_rng(5)
    runs = [rng.normal(size=(n, 5)) for n in (1, 2, 3, 5, 4, 3)]
    field = pd_.Field({}, np.zeros((1, 5)), rng.normal(size=(5, 5)))
    for run, got in zip(runs, field.decode(runs), strict=True):
        value = {p: sum(run[i, k] for i, k in enumerate(p)) + sum(field.steps[a, b] for a, b in itertools.pairwise(p)) for p in itertools.product(range(5), repeat=len(run))}
        assert tuple(got) == max(value, key=value.get)


def test_table_with_odd_rows(spark):
    rows = pd_.personal_data(frame(spark, [None, "", "a@b.example " * 3000, "+1 234 555 0000"], [None, 1, 1, 2])).collect()
    assert sorted(len(r.base) for r in rows) == [0, 0, 1, 3000]
    assert pd_.personal_data(frame(spark, [])).collect() == []
