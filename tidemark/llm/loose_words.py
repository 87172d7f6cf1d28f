"""Tokenize text into 64-bit word hashes, ignoring case, punctuation and whitespace."""

import re
import unicodedata

import numpy as np

from tidemark.llm.texts import chunks, code_points, ngram_hashes

_BETWEEN_WORDS, _IN_WORD, _WHOLE_WORD = range(3)
# Kana and Chinese characters are written without spaces, so each counts as a word.
_UNSPACED_RANGES = ((0x3040, 0x3100), (0x3400, 0xA000), (0x20000, 0x34000))
# There are no letters or digits at or above this code point.
_CODE_POINT_LIMIT = 0x34000
_CODE_POINT_BITS = 21
_SEPARATOR_PATTERN = re.compile(r"[\s,/。、，]")


class WordTokenizer:
    """Splits text into words: runs of letters, digits and combining marks."""

    def __init__(self):
        categories = map(unicodedata.category, map(chr, range(_CODE_POINT_LIMIT + 1)))
        self._kinds = np.array(
            [category[0] in "LNM" for category in categories], np.uint8
        )
        for start, end in _UNSPACED_RANGES:
            self._kinds[start:end] *= _WHOLE_WORD

    def hashes(self, text: str) -> np.ndarray:
        """Hash each word by summing the hashes of its (case-folded character, position) pairs."""
        return np.concatenate(
            list(map(self._chunk_hashes, chunks(text, _SEPARATOR_PATTERN)))
        )

    def spans(self, text: str) -> np.ndarray:
        """Return a two-row array with the start and end offsets of each word."""
        spans, offset = [], 0
        for chunk in chunks(text, _SEPARATOR_PATTERN):
            char_classes = self._kinds.take(code_points(chunk), mode="clip")
            ends = len(char_classes) - _find_word_starts(char_classes[::-1])[::-1]
            spans.append(
                offset + np.array([_find_word_starts(char_classes), ends], np.int32)
            )
            offset += len(chunk)
        return np.hstack(spans)

    def _chunk_hashes(self, text: str) -> np.ndarray:
        codes = code_points(text.casefold())
        char_classes = self._kinds.take(codes, mode="clip")
        starts = _find_word_starts(char_classes)
        word_start = np.repeat(
            np.append(0, starts), np.diff(starts, prepend=0, append=len(codes))
        )
        positional_codes = codes + (
            (np.arange(len(codes)) - word_start) << _CODE_POINT_BITS
        )
        char_hashes = ngram_hashes(ngram_hashes(positional_codes.view(np.uint64), 1), 1)
        return np.add.reduceat(char_hashes * (char_classes != _BETWEEN_WORDS), starts)


def _find_word_starts(char_classes: np.ndarray) -> np.ndarray:
    is_start = char_classes != _BETWEEN_WORDS
    in_word = char_classes == _IN_WORD
    is_start[1:] &= ~(in_word[1:] & in_word[:-1])
    return np.flatnonzero(is_start)
