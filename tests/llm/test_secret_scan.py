"""Guess costs against all segmentations, and texts that would be slow to scan pair by pair. All secrets are made up for the tests."""

from __future__ import annotations

import math
import random
import time

import pytest

from gridcarbon.llm import secret_scan

RANKS = {"summer": 3, "pass": 1, "word": 2, "password": 7, "house": 20, "sum": 50}


def least_cost(value: str) -> float:
    """The cheapest of all segmentations, each tried from the beginning to the end."""
    segments = secret_scan.cheap_segments(value, RANKS)

    def rest(at: int, tried: bool) -> float:
        if at == len(value):
            return 0.0
        more = math.log10(2) if at else 0.0
        one = secret_scan._tries(value[at]) + (0.0 if tried else more)
        return min([one + rest(at + 1, True), *(more + cost + rest(end, False) for end, cost in segments.get(at, ()))])

    return rest(0, False)


def test_guess_cost_is_the_least_of_all_segmentations():
    pick = random.Random(3)
    parts = ["summer", "Pa55", "word", "house", "1999", "12.03.2021", "aaa", "abab", "qwe", "asdf", "x", "7", "#", "Q"]
    for _ in range(400):
        value = "".join(pick.choices(parts, k=pick.randint(1, 4)))[:14]
        assert secret_scan.guess_cost(value, RANKS) == pytest.approx(least_cost(value)), value


def test_long_texts_take_seconds():
    lines = "token=Zk3vQ9xT7w#pL\n" * 50_000
    start = time.monotonic()
    found = secret_scan.find_secrets(lines, RANKS)
    assert sum(x[0] == "assign" for x in found) == 50_000
    secret_scan.find_secrets("token" * 200_000, RANKS)
    assert time.monotonic() - start < 60


def test_names_of_any_length_are_rated():
    name = "token" + "_of_a_service" * 40
    text = f"see {name}: 'Zk3#vQ9!xT7w' and my_{name}='Zk3#vQ9!xT7w'"
    assert [text[a:b].endswith("xT7w") for kind, a, b in secret_scan.find_secrets(text, {}) if kind == "guess"] == [True, True]
