"""Match word windows (n-grams) from benchmark items using one Aho-Corasick automaton and exact verification.

Windows overlap, so indexing all of them would store each word ten times. The automaton indexes anchors instead:
short word sequences spaced so that every window of an item contains one. When an anchor matches, the surrounding
windows are verified against the item text. An item shorter than a window is its own anchor.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
import xxhash

WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALISATION_TABLE = bytes(
    byte if WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()


def normalise_words(text: bytes) -> list[bytes]:
    """Lower-case A to Z and split the text into words on non-alphanumeric ASCII characters."""
    return text.translate(_NORMALISATION_TABLE).split()


class WindowMatcher:
    """An index of all `window`-word sequences in a set of (id, text) items. Shorter items are indexed whole."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int):
        self._window = window
        # Shorter anchors would shrink the automaton but produce false positives in most texts.
        self._anchor_words = max(2 * window // 5, 1)
        self._items = [
            (item_id, b" ".join(words))
            for item_id, text in items
            if (words := normalise_words(bytes(text)))
        ]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for _, text in self._items:
            for anchor in self._anchors(text.split()):
                self._automaton.add_word(_join_with_padding(anchor), len(anchor))
        self._automaton.make_automaton()
        windows = np.fromiter(self._windows(), np.dtype((np.uint32, 4)))
        order = windows[:, 0].argsort()
        self._hashes = windows[order, 0].astype(np.int64)
        self._places = windows[order, 1:]

    def occurrences(
        self, words: list[bytes]
    ) -> Iterator[tuple[int, int, frozenset[str | None]]]:
        """Yield (start, end, item ids) for each matching window in `words` from `normalise_words`, in text order."""
        ids_by_phrase = {}
        for start, end in sorted(set(self._candidates(words))):
            if (phrase := b" ".join(words[start:end])) not in ids_by_phrase:
                ids_by_phrase[phrase] = frozenset(self._holders(phrase))
            if ids_by_phrase[phrase]:
                yield start, end, ids_by_phrase[phrase]

    def _anchors(self, words: list[bytes]) -> list[list[bytes]]:
        """Select anchors greedily, placing each at the end of the first window not yet covered."""
        stride = self._window - self._anchor_words + 1
        return [
            words[end - self._anchor_words : end]
            for end in range(self._window, len(words) + 1, stride)
        ] or [words]

    def _windows(self) -> Iterator[tuple[int, int, int, int]]:
        """Yield (hash, item index, start offset, end offset) for each distinct window of each item."""
        for item_index, (_, text) in enumerate(self._items):
            starts = [0, *accumulate(len(word) + 1 for word in text.split())]
            bounds = zip(starts, starts[self._window :] or starts[-1:], strict=False)
            for phrase, start in {
                text[start : next_start - 1]: start for start, next_start in bounds
            }.items():
                yield _hash(phrase), item_index, start, start + len(phrase)

    def _candidates(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield word spans for each automaton match, which may be a whole item, and each window with an anchor."""
        padded_text = _join_with_padding(words)
        end = position = 0
        for end_offset, length in (
            self._automaton.iter(padded_text) if self._items else ()
        ):
            end += padded_text.count(" ", position, end_offset)
            position, match_start = end_offset, end - length
            yield match_start, end
            if length == self._anchor_words:
                for start in range(
                    max(end - self._window, 0),
                    min(match_start, len(words) - self._window) + 1,
                ):
                    yield start, start + self._window

    def _holders(self, phrase: bytes) -> Iterator[str | None]:
        """Yield the ids of items that have `phrase` as a window, comparing the text to rule out hash collisions."""
        digest = _hash(phrase)
        low, high = self._hashes.searchsorted([digest, digest + 1])
        for item_index, start, end in self._places[low:high].tolist():
            item_id, text = self._items[item_index]
            if text[start:end] == phrase:
                yield item_id


def _hash(phrase: bytes) -> int:
    return xxhash.xxh32_intdigest(phrase)


def _join_with_padding(words: list[bytes]) -> str:
    """Join words with a space on both sides of each, so that matches align with word boundaries."""
    return b" ".join([b"", *words, b""]).decode("latin-1")
