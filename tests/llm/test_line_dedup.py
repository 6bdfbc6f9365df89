"""Common lines against a plain count, and documents added to and removed from the counts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from gridcarbon.llm import line_dedup

SCHEMA = "doc_id long, text string, block long, keys string"
NOTICE, SMALL = "All rights reserved.", {ord(x): x.lower() for x in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def key(line: str) -> str:
    return line.strip(line_dedup.SPACE).translate(SMALL)


def plain(texts: dict[int, str | None], least: int) -> dict[int, tuple]:
    split = {i: (text or "").split("\n") for i, text in texts.items()}
    counts = Counter(k for lines in split.values() for k in {key(x) for x in lines} if k)
    kept = {i: [x for x in lines if counts[key(x)] < least] for i, lines in split.items()}
    return {i: ("\n".join(kept[i]), len(split[i]), len(split[i]) - len(kept[i])) for i in texts}


def frame(spark, texts: dict[int, str | None]):
    return spark.createDataFrame([(i, text, 1, "clash") for i, text in texts.items()], SCHEMA).repartition(3)


def cleaned(stored, index, least: int) -> dict[int, tuple]:
    return {x.doc_id: (x.text, x.n_lines, x.n_dropped) for x in line_dedup.without_common_lines(stored, index, least).collect()}


@pytest.fixture(scope="module")
def texts():
    texts = {i: f"Own line {i}\n  {NOTICE.upper() if i % 2 else NOTICE}\t\n\nmenu {i % 4}\nmenu {i % 4}" for i in range(12)}
    return texts | {20: None, 21: "", 22: "\n\n", 23: "ÄRGER\närger\n" * 3, 24: "\n".join(f"line {i}" for i in range(30_000))}


def test_lines_of_many_documents_go(spark, texts):
    stored = line_dedup.store_lines(frame(spark, texts))
    for least in (2, 3, 10):
        assert cleaned(stored, line_dedup.count_lines(stored, min_documents=least), least) == plain(texts, least)


def test_removed_documents_bring_lines_back(spark, texts):
    first, later = ({i: t for i, t in texts.items() if (i < 8) == part} for part in (True, False))
    stored, added = line_dedup.store_lines(frame(spark, first)), line_dedup.store_lines(frame(spark, later))
    index = line_dedup.count_lines(stored, min_documents=10)
    assert cleaned(stored, index, 10) == plain(first, 10)  # eight documents have the notice
    grown = line_dedup.count_lines(added, index, min_documents=10)
    both = plain(texts, 10)
    assert cleaned(stored, grown, 10) == {i: both[i] for i in first} != plain(first, 10)
    shrunk = line_dedup.count_lines(added, grown, remove=True, min_documents=10)
    assert cleaned(stored, shrunk, 10) == plain(first, 10)
    with pytest.raises(Exception, match="more documents were removed"):
        line_dedup.count_lines(added, shrunk, remove=True, min_documents=10)


def test_no_documents(spark):
    stored = line_dedup.store_lines(spark.createDataFrame([(None, "no id", 1, "")], SCHEMA))
    assert cleaned(stored, line_dedup.count_lines(stored), 10) == {}


def test_filter_gains_and_loses_keys():
    keys = np.random.default_rng(1).integers(0, 2 ** 64, 40_000, np.uint64).view(line_dedup.KEY)
    members, others = keys[:10_000], keys[10_000:]
    found = line_dedup.CuckooFilter(len(members))
    assert found.add(members) and found.holds(members).all()
    assert found.holds(others).mean() < 0.001
    found.remove(members[:5000])
    assert found.holds(members[5000:]).all() and found.holds(members[:5000]).mean() < 0.001
    assert not line_dedup.CuckooFilter(10).add(members)
