"""Fast encoding with byte-level tokenizers, which preserve all whitespace.

Such a tokenizer splits text with a fixed regex and encodes each match independently. No match spans
the boundary from a non-whitespace character to a space, or from a letter to punctuation. Splitting
at those boundaries leaves few distinct segments in a corpus, and each is encoded only once.
"""

import re
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tidemark.llm.tokenizing import TokenIdCache

# The letters of the Latin, Greek and Cyrillic scripts.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
_WHITESPACE_LAST_BYTES = {
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
}

# Text is split between two adjacent bytes whose entries in these lookup tables share a bit flag.
_AT_SPACE, _AT_MARK = 1, 2
_SPLIT_AFTER = bytes(
    _AT_SPACE * (byte not in _WHITESPACE_LAST_BYTES)
    + _AT_MARK * (chr(byte) in string.ascii_letters)
    for byte in range(256)
)
_SPLIT_BEFORE = bytes(
    _AT_SPACE * (chr(byte) == " ") + _AT_MARK * (chr(byte) in ".,;:!?\n")
    for byte in range(256)
)


class SegmentEncoder:
    """Encodes whole texts, without special tokens, padding or truncation.

    The token ids always match the tokenizer's own output. If the tokenizer does not support segment
    encoding, each text is encoded without splitting.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._may_cut = _supports_segment_encoding(self._tokenizer)
        self._known = TokenIdCache(
            self._segment_encoder() if self._may_cut else self._ids_of
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of UTF-8 texts and each text's end offset in them."""
        joined = b"".join(texts)
        text_ends = np.cumsum(list(map(len, texts)), dtype=np.int64)
        is_boundary = np.zeros(len(joined) + 1, bool)
        if self._may_cut:
            is_boundary[1:-1] = _find_split_points(joined)
        is_boundary[0] = is_boundary[text_ends] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(joined)
        )
        dict_encoded = segments.dictionary_encode()
        ids = self._known.look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[boundaries.searchsorted(text_ends)],
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _segment_encoder(self) -> Callable[[str], list[int]]:
        """Build a segment encoder. A word is a single regex match, so it skips pre-tokenization."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        model = self._tokenizer.model
        translation_table = {
            ord(char): pre_tokenize(char)[0][0] for char in f" {_LETTERS}"
        }
        is_word = re.compile(f" ?[{_LETTERS}]+").fullmatch

        def encode(segment: str) -> list[int]:
            if is_word(segment):
                return [
                    token.id
                    for token in model.tokenize(segment.translate(translation_table))
                ]
            return self._ids_of(segment)

        return encode


def _find_split_points(text: bytes) -> np.ndarray:
    after_flags = text.translate(_SPLIT_AFTER)
    before_flags = text.translate(_SPLIT_BEFORE)
    return (
        np.frombuffer(after_flags, np.uint8)[:-1]
        & np.frombuffer(before_flags, np.uint8)[1:]
    )


def _supports_segment_encoding(tokenizer: Tokenizer) -> bool:
    """Check that no setting or added token could make splitting a text change its token ids."""
    pre_tokenizer = tokenizer.pre_tokenizer
    if tokenizer.normalizer is not None or not isinstance(pre_tokenizer, ByteLevel):
        return False
    conflicts = (
        token.lstrip
        or token.rstrip
        or token.single_word
        or " " in token.content
        or token.content.isalpha()
        or _find_split_points(token.content.encode()).any()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(conflicts)
    )
