"""Tests for anchor lookup and exact match verification against a brute-force sliding window search."""

import pickle

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickmill.llm import matching
from clickmill.llm.matching import WindowMatcher

SMALL_VOCAB_WORD_LISTS = st.lists(
    st.sampled_from([b"a", b"b", b"ab", "é".encode()]), max_size=30
)


def make_matcher(items: list[list[bytes]], window_size: int) -> WindowMatcher:
    return WindowMatcher(
        [(str(item_id), b" ".join(item)) for item_id, item in enumerate(items)],
        window_size,
    )


def reference_occurrences(
    items: list[list[bytes]], words: list[bytes], window_size: int
) -> list[tuple]:
    item_ids_by_span = {}
    for item_id, item in enumerate(items):
        length = min(window_size, len(item))
        windows = [
            item[start : start + length]
            for start in range(len(item) - length + 1)
            if item
        ]
        for start in range(len(words)):
            if words[start : start + length] in windows:
                item_ids_by_span.setdefault((start, start + length), set()).add(
                    str(item_id)
                )
    return [(*span, item_ids_by_span[span]) for span in sorted(item_ids_by_span)]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(SMALL_VOCAB_WORD_LISTS, max_size=5),
    SMALL_VOCAB_WORD_LISTS,
    st.integers(0, 12),
    st.integers(0, 30),
    st.integers(1, 13),
)
def test_occurrences_match_brute_force_reference(items, noise, start, end, window_size):
    words = [word for item in items for word in item[start:end]] + noise
    assert list(
        make_matcher(items, window_size).occurrences(words)
    ) == reference_occurrences(items, words, window_size)


@pytest.mark.parametrize("length", range(10, 25))
def test_each_full_window_matches_regardless_of_anchor_position(length):
    item = [b"w%d" % i for i in range(length)]
    matcher = make_matcher([item], 10)
    for start in range(length - 9):
        assert list(matcher.occurrences(item[start : start + 10])) == [(0, 10, {"0"})]
        assert not list(matcher.occurrences([b"x", *item[start : start + 9], b"x"]))


def test_hash_collisions_do_not_affect_matches(monkeypatch):
    monkeypatch.setattr(matching, "_hash", lambda phrase: 2**32 - 1)
    items = [b"a b c d e f".split(), b"c d".split(), b"x b c d e".split()]
    words = b"y b c d e f a b c d e".split()
    assert list(make_matcher(items, 5).occurrences(words)) == reference_occurrences(
        items, words, 5
    )


def test_serialized_matcher_size_is_bounded_relative_to_benchmark():
    items = [
        [b"%dw%d" % (position, item_id) for position in range(60)]
        for item_id in range(300)
    ]
    assert len(pickle.dumps(make_matcher(items, 10))) < 25 * sum(
        len(b" ".join(item)) for item in items
    )
