"""Batch encoding of texts to token ids using a ``tokenizers`` definition file."""

import json
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from kerbside.llm.arrays import (
    get_bytes_and_offsets,
    to_binary_array,
    iter_batch_slices,
)

_BYTES_PER_CALL = 2**14
_WORDS_PER_RUN = 32
# Latin and Cyrillic letters, which are classified consistently across Unicode versions.
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ſЀ-џ]+$"
# A control byte and its representation in a byte-level vocabulary.
_SEPARATOR, _SEPARATOR_TOKEN = "\x01", "ā"
_NOWHERE, _BEFORE, _BETWEEN = range(3)
# In UTF-8, every non-ASCII whitespace character begins with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class BatchTokenizer:
    """Produces the same ids as ``Tokenizer.encode`` without special tokens, padding or truncation.

    A byte-level BPE splits text into words and encodes each independently. For these tokenizers,
    batches are split at pre-tokenization boundaries and each distinct segment is encoded only
    once, which is several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._unsplit = Tokenizer(self._tokenizer.model)
        self._unsplit.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        vocabulary = self._tokenizer.get_vocab()
        self.id_type = np.min_scalar_type(max(vocabulary.values())).newbyteorder("<")
        self._cuts = _build_split_table(json.loads(definition))
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(
        self, batches: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and per-text offsets for each batch of non-null texts.

        Segments are deduplicated across batches, but only one batch is expanded to ids at a time.
        """
        if self._cuts is None:
            yield from map(self._encode_whole, batches)
            return
        segments, offsets_by_batch = zip(
            *(self._stretches(*get_bytes_and_offsets(texts)) for texts in batches)
        )
        segments = pa.chunked_array(segments).dictionary_encode().combine_chunks()
        encoded = self._encode_each(segments.dictionary)
        for text_offsets in offsets_by_batch:
            ids, starts = get_bytes_and_offsets(
                encoded.take(segments[: text_offsets[-1]].indices)
            )
            yield ids.view(self.id_type), starts[text_offsets] // self.id_type.itemsize
            segments = segments[text_offsets[-1] :]

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.empty(0, self.id_type),
            *(self._ids(text.as_py()) for text in texts),
        ]
        return np.concatenate(encoded), np.cumsum(list(map(len, encoded)))

    def _stretches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Split texts at every safe boundary and return the segments and per-text offsets."""
        split_types = self._cuts[data[:-1], data[1:]]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = split_types == _BETWEEN
        is_boundary[:-2] |= split_types == _BEFORE
        is_boundary[offsets] = True
        splits = np.flatnonzero(is_boundary)
        return to_binary_array(data, splits).cast(pa.binary()), np.searchsorted(
            splits, offsets
        )

    def _encode_each(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of each segment, packed as bytes."""
        segments = segments.cast(pa.large_string())
        is_word = pc.match_substring_regex(segments, _SINGLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        other_ids = self._in_calls(
            partial(self._ids, is_split=True), segments.filter(~is_word)
        )
        word_ids = self._in_calls(self._word_ids, segments.filter(is_word))
        return pa.concat_arrays([other_ids, word_ids]).take(
            is_word.argsort(stable=True).argsort()
        )

    def _in_calls(
        self, encode: Callable[[list[str]], np.ndarray], segments: pa.Array
    ) -> pa.Array:
        """Encode segments in batches, recovering segment boundaries from token byte lengths."""
        batches = (
            segments[span] for span in iter_batch_slices(segments, _BYTES_PER_CALL)
        )
        ids = np.concatenate([encode(np.asarray(batch).tolist()) for batch in batches])
        ends = np.cumsum(self._token_bytes[ids])
        return to_binary_array(
            ids, np.searchsorted(ends, get_bytes_and_offsets(segments)[1], side="right")
        )

    def _ids(self, text: str | list[str], is_split: bool = False) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=is_split, add_special_tokens=False
        )
        return np.array(encoding.ids, self.id_type)

    def _word_ids(self, words: list[str]) -> np.ndarray:
        """Encode words joined by a non-merging byte to skip regex splitting, the dominant cost."""
        starts = range(0, len(words), _WORDS_PER_RUN)
        chunks = [
            _SEPARATOR.join(words[start : start + _WORDS_PER_RUN]) for start in starts
        ]
        encodings = self._unsplit.encode_batch_fast(chunks)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.id_type
        )
        return ids[ids != self._unsplit.token_to_id(_SEPARATOR_TOKEN)]


def _build_split_table(definition: dict) -> np.ndarray | None:
    """Build a byte-pair lookup table of safe byte-level BPE splits, or None if unsupported."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = [token["content"] for token in definition["added_tokens"]]
    boundary_options = ("single_word", "lstrip", "rstrip")
    model_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    if (
        (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or definition["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in definition["added_tokens"]
            for option in boundary_options
        )
        or not all(
            token.isascii() and not token.isalpha() and " " not in token
            for token in added_tokens
        )
        or not model["vocab"].keys() >= set(ByteLevel.alphabet())
        or "".join(model["vocab"]).count(_SEPARATOR_TOKEN) > 1
    ):
        return None
    split_table = np.full((256, 256), _NOWHERE, np.uint8)
    # A space attaches to the following word, and a run of letters ends at the first non-letter.
    split_table[ord(" "), ord("!") :] = _BEFORE
    split_table[
        ord(" "),
        [*_UNICODE_SPACE_LEAD_BYTES, *(ord(token[0]) for token in added_tokens)],
    ] = _NOWHERE
    letters = [byte for byte in range(128) if chr(byte).isalpha()]
    split_table[
        np.ix_(letters, [byte for byte in range(128) if byte not in letters])
    ] = _BETWEEN
    for left, right in chain.from_iterable(
        pairwise(token.encode()) for token in added_tokens
    ):
        split_table[left, right] = _NOWHERE
    return split_table
