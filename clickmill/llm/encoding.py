"""Encode texts as packed token ids with the `tokenizers` library."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_TRAILING_PUNCTUATION = '.,!?;:)"#$%&*'
_PROBE_TEXT = "It's  a\tprobe: Word, word... 12.5% (a\u0301 \u0301b)\n\nİs ΟΔΟΣ 語 don't <|endoftext|>end!! "

# The cache keeps the earliest pieces seen, since the frequent ones are among them.
_REMEMBERED_PIECES = 1_200_000
_BYTES_AT_ONCE = 8 << 20
_PIECES_PER_CALL = 200


class Encoder:
    """Encodes whole texts as little-endian token ids of two bytes, or four if the vocabulary requires it.

    A tokenizer that uses an end-of-word suffix and drops whitespace encodes a word the same way in any context. For
    such tokenizers, each distinct word is encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab = self._tokenizer.get_vocab()
        self.id_type = np.dtype(
            "<u2" if max(end_id, *vocab.values()) < 1 << 16 else "<u4"
        )
        self._end = self._packed([end_id])
        self._pieces: list[pa.Array] = []
        self._ids: list[pa.Array] = []
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self.by_word = bool(suffix) and self._from_words(pa.array([_PROBE_TEXT])) == [
            self._whole(_PROBE_TEXT)
        ]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the packed token ids of each text, followed by the end token id."""
        batch_ids = (
            np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
            // _BYTES_AT_ONCE
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(texts)]
        ):
            batch = texts[start:end]
            for ids in (
                self._from_words(batch)
                if self.by_word
                else map(self._whole, batch.to_pylist())
            ):
                yield ids + self._end

    def _packed(self, ids: list[int]) -> bytes:
        return np.array(ids, self.id_type).tobytes()

    def _whole(self, text: str) -> bytes:
        return self._packed(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )

    def _from_words(self, texts: pa.Array) -> list[bytes]:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().cast(pa.string()).dictionary_encode()
        piece_ids = self._look_up(_split_trailing_punctuation(dict_encoded.dictionary))
        word_ids = _concat_parts(piece_ids, np.arange(0, len(piece_ids) + 1, 2))
        return _concat_parts(
            word_ids.take(dict_encoded.indices), words.offsets
        ).to_pylist()

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece. The cache is held in Arrow arrays, so only misses reach Python."""
        dict_encoded = pieces.dictionary_encode()
        # Build the hash table from the small current batch and probe it with the much larger cache.
        match_indices = pc.index_in(
            pa.chunked_array(self._pieces, pa.string()), dict_encoded.dictionary
        )
        cached_ids = pa.chunked_array(self._ids, pa.binary()).filter(
            match_indices.is_valid()
        )
        positions = np.full(len(dict_encoded.dictionary), -1)
        positions[match_indices.drop_null().to_numpy()] = np.arange(len(cached_ids))
        misses = dict_encoded.dictionary.filter(positions < 0)
        positions[positions < 0] = len(cached_ids) + np.arange(len(misses))
        texts = misses.to_numpy(zero_copy_only=False)
        batches = (
            texts[i : i + _PIECES_PER_CALL].tolist()
            for i in range(0, len(misses), _PIECES_PER_CALL)
        )
        new_ids = pa.chunked_array(
            map(self._encode_pieces, batches), pa.binary()
        ).combine_chunks()
        if 0 < len(misses) <= _REMEMBERED_PIECES - len(match_indices):
            self._pieces.append(misses)
            self._ids.append(new_ids)
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            positions[dict_encoded.indices.to_numpy()]
        )

    def _encode_pieces(self, pieces: list[str]) -> pa.Array:
        """Encode pieces, batching alphabetic ones into one tokenizer call and splitting at end-of-word tokens."""
        alpha_pieces = [piece for piece in pieces if piece.isalpha()]
        ids = self._whole(" ".join(alpha_pieces))
        end_offsets = (
            np.flatnonzero(self._ends_word[np.frombuffer(ids, self.id_type)]) + 1
        ) * self.id_type.itemsize
        parts = [ids[start:end] for start, end in pairwise([0, *end_offsets.tolist()])]
        ids_by_piece = (
            dict(zip(alpha_pieces, parts, strict=True))
            if len(parts) == len(alpha_pieces)
            else {}
        )
        return pa.array(
            [ids_by_piece.get(piece) or self._whole(piece) for piece in pieces],
            pa.binary(),
        )


def _split_trailing_punctuation(words: pa.StringArray) -> pa.StringArray:
    """Split each word in two: its alphabetic stem and trailing punctuation, or the whole word and an empty string.

    The last letter must be in Latin-1. Normalising others can leave a combining mark, which joins the punctuation.
    """
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    can_split = pc.and_(
        pc.utf8_is_alpha(stems), pc.less_equal(pc.utf8_slice_codeunits(stems, -1), "ÿ")
    )
    _, offsets, content = words.buffers()
    split_offsets = np.frombuffer(offsets, np.int32, len(words) + 1).repeat(2)[:-1]
    split_offsets[1::2] += pc.binary_length(
        pc.if_else(can_split, stems, words)
    ).to_numpy()
    return pa.StringArray.from_buffers(
        2 * len(words), pa.py_buffer(split_offsets), content
    )


def _concat_parts(parts: pa.Array, offsets: pa.Array | np.ndarray) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), b"")
