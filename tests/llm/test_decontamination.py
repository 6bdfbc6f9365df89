"""Found test items against a plain comparison of every item with every window of every text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from gridcarbon.llm.decontamination import Index, shingles, window_words

EMMA = (1, "Who wrote Emma? Jane Austen.")
LONG = (2, " ".join(f"long{i}" for i in range(400)))


def found(index: Index, text: str) -> list[int]:
    return [x[1] for x in index.matches(pa.array([text]), 0.7, 0.5)]


def test_a_long_item_does_not_change_what_short_ones_match():
    filler = [f"w{i}" for i in range(300)]
    for i, word in enumerate(EMMA[1].split()):
        filler[i * 60] = word
    for items in ([EMMA], [EMMA, LONG]):
        index = Index(items)
        assert found(index, " ".join(filler)) == []
        assert found(index, " ".join([*filler[1:59], *EMMA[1].split(), *filler[61:119]])) == [1]
    assert found(Index([EMMA, LONG]), "before " + LONG[1].upper() + " after") == [2]


def test_short_items_are_found_word_for_word():
    index = Index([(1, "Is it true?"), (2, "Really?"), (3, "")])
    assert found(index, "He asked: is it true? Nobody knew.") == [1]
    assert found(index, "It is, they said, not true? Or so.") == []
    assert found(index, "Oh really? Yes.") == [2]


def test_matches_equal_a_plain_comparison():
    random = np.random.default_rng(8)
    some = lambda n: [f"w{x}" for x in random.zipf(1.3, n) % 300]
    items = [(i, some(n)) for i, n in enumerate(random.integers(6, 150, 30))]
    index = Index([(i, " ".join(x)) for i, x in items])
    texts = []
    for i, words in items:
        cut = words[:len(words) * random.integers(5, 11) // 10]
        texts.append([*some(random.integers(0, 300)), *cut, *some(random.integers(0, 200))])
    expected = set()
    for row, text in enumerate(texts):
        for place, (i, words) in enumerate(items):
            size, question, answer = index.parts[place]
            step = window_words(len(words))
            for start in range(0, len(text), step):
                window = text[start:start + 2 * step]
                score = sum(index.share(index.words.index(w).as_py(), place) for w in set(window) & set(words))
                if score >= 0.7 and len(question & shingles(window, size)) >= 0.5 * len(question) and len(answer & set(window)) >= 0.5 * len(answer):
                    expected.add((row, i))
    got = {x[:2] for x in index.matches(pa.array([" ".join(x) for x in texts]), 0.7, 0.5)}
    assert got == expected and len(got) > 10
