"""Word and term extraction for batches of texts. Terms are whole words and their prefixes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.llm.arrays import get_bytes_and_offsets, to_binary_array, expand_ranges

STEM_LENGTHS = range(4, 9)
# Lowercases ASCII letters and maps non-alphanumeric ASCII characters to spaces.
_CASE_FOLD_TABLE = np.array(
    [ord(chr(byte).lower() if chr(byte).isalnum() else " ") for byte in range(128)]
    + list(range(128, 256)),
    np.uint8,
)


class Words:
    """Dictionary-encoded words of non-null texts, each with a ``text`` and a ``spelling`` index.

    String processing runs once per distinct spelling, regardless of frequency. Case and
    punctuation are ignored. Whole-word terms end in a space to distinguish them from stems.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = get_bytes_and_offsets(texts)
        word_lists = pc.utf8_split_whitespace(
            to_binary_array(_CASE_FOLD_TABLE[data], offsets).cast(pa.large_string())
        )
        words = word_lists.flatten()
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        encoded = words.dictionary_encode()
        self.text = word_lists.value_parent_indices().to_numpy()[is_nonempty]
        self.spelling = encoded.indices.to_numpy()[is_nonempty]
        self.spellings = len(encoded.dictionary)
        self.per_text = np.bincount(self.text, minlength=len(texts))
        self._term_owners, self._terms = _extract_terms(encoded.dictionary)

    def matches(self, terms: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the spelling index and term index of each match against ``terms``."""
        value_set = pa.array(terms, self._terms.type)
        term_indices = pc.index_in(self._terms, value_set).fill_null(-1).to_numpy()
        return self._term_owners[term_indices >= 0], term_indices[term_indices >= 0]

    def count(self, terms: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse frequencies of ``terms`` as text indices, term indices and counts."""
        return self._tally(*self.matches(terms))

    def terms_by_text(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the term vocabulary and the indices of each distinct (text, term) pair."""
        encoded = self._terms.dictionary_encode()
        text_indices, term_indices, _ = self._tally(
            self._term_owners, encoded.indices.to_numpy()
        )
        return encoded.dictionary, text_indices, term_indices

    def _tally(
        self, spelling_indices: np.ndarray, term_indices: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Convert (spelling, term) index pairs into (text, term) index pairs with counts."""
        counts = np.bincount(spelling_indices, minlength=self.spellings)
        starts = np.cumsum(counts) - counts
        word_indices, entry_indices = expand_ranges(
            starts[self.spelling], counts[self.spelling]
        )
        pairs, frequencies = np.unique_counts(
            self.text[word_indices] << 32
            | term_indices[spelling_indices.argsort()][entry_indices]
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, frequencies


def _extract_terms(spellings: pa.Array) -> tuple[np.ndarray, pa.Array]:
    words = pc.replace_substring_regex(pc.utf8_lower(spellings), r"[\pP\p{Cf}]", "")
    word_lengths = pc.utf8_length(words).to_numpy()
    space, empty = (pa.scalar(text, words.type) for text in (" ", ""))
    spelling_indices = [np.arange(len(words))]
    terms = [pc.binary_join_element_wise(words, space, empty)]
    for length in STEM_LENGTHS:
        spelling_indices.append(np.flatnonzero(word_lengths >= length))
        terms.append(
            pc.utf8_slice_codeunits(words.take(spelling_indices[-1]), 0, length)
        )
    return np.concatenate(spelling_indices), pa.concat_arrays(terms)
