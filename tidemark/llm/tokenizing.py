"""Per-partition text tokenization using the ``tokenizers`` library."""

import string
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKEN_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, token_ids array<int>"
)

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_REMEMBERED_BYTES = 48 << 20
_WORDS_PER_BATCH = 4_096
_WHITESPACE_PROBE = (
    " One, two\tthree\n\n4  it's (É) \N{COMBINING ACUTE ACCENT}x\r\n-\x0b-\x0c. . end "
)

# A plain word is a run of these letters, optionally followed by these punctuation marks.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_PUNCTUATION = string.punctuation.replace("'", "")
_PLAIN_PROBES = (_LETTERS + _PUNCTUATION, "The", "tokenizers,", "Größe.", "añO?!", "s")


def tokenize_in_order(docs: DataFrame, tokenizer_file: str, eos_id: int) -> DataFrame:
    """Tokenize documents into ``TOKEN_SCHEMA`` rows, preserving order. Texts must be non-null.

    Each partition becomes a ``shard``, and ``shard_offset`` is the document's token offset in it.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_json)
        shard_offset = 0
        for batch in batches:
            id_lists = encoder.encode(batch["text"])
            ids = np.insert(
                id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[1:], eos_id
            )
            offsets = id_lists.offsets.to_numpy() + np.arange(len(id_lists) + 1)
            columns = {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "shard_offset": shard_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": pa.ListArray.from_arrays(offsets, ids),
            }
            yield pa.record_batch(columns)
            shard_offset += len(ids)
            # The word cache grows with each batch, so its old buffers cannot be reused.
            pa.default_memory_pool().release_unused()
        # The Python worker is reused, and Arrow would otherwise retain the word cache's memory.
        del encoder
        pa.default_memory_pool().release_unused()

    sharded_docs = docs.select(
        "doc_id",
        F.make_valid_utf8("text").alias("text"),
        F.spark_partition_id().alias("shard"),
    )
    return sharded_docs.mapInArrow(tokenize_partition, TOKEN_SCHEMA)


class TextEncoder:
    """Encodes whole texts, without special tokens, padding or truncation.

    Two fast paths produce the same ids several times faster, each enabled only if probe strings
    show that the tokenizer supports it. If the tokenizer discards whitespace, each distinct word is
    encoded once and cached. If it is also case-insensitive and normalizes plain words letter by
    letter, their letters go directly to its model, bypassing the normalizer and pre-tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._ids_of = partial(_ids_of, tokenizer)
        self._letter_runs, self._others = TokenIdCache(
            _make_letter_encoder(tokenizer)
        ), TokenIdCache(self._ids_of)
        per_word_ids = sum(map(self._ids_of, _WHITESPACE_PROBE.split()), [])
        self._drops_spaces = per_word_ids == self._ids_of(_WHITESPACE_PROBE)
        probes = [
            *_PLAIN_PROBES,
            *map(str, tokenizer.get_added_tokens_decoder().values()),
        ]
        fast_path_ids = self._encode_in_parts(pa.array(probes)).to_pylist()
        self._only_respells = fast_path_ids == list(map(self._ids_of, probes))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._drops_spaces:
            id_lists = [
                np.array(self._ids_of(text.as_py()), np.int32) for text in texts
            ]
            return pa.array(id_lists, _TOKEN_IDS_TYPE)
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_array = words.values.dictionary_encode()
        encode_words = (
            self._encode_in_parts if self._only_respells else self._others.look_up
        )
        return _concat_lists(
            encode_words(dict_array.dictionary).take(dict_array.indices), words.offsets
        )

    def _encode_in_parts(self, words: pa.Array) -> pa.ListArray:
        """Encode a plain word's letters and punctuation separately, and any other word whole."""
        stems = pc.ascii_rtrim(words, _PUNCTUATION)
        is_plain = pc.match_substring_regex(stems, f"^[{_LETTERS}]+$")
        letter_ids = self._letter_runs.look_up(
            pc.if_else(is_plain, pc.ascii_lower(stems), "")
        )
        remainder_ids = self._others.look_up(
            pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), words)
        )
        interleaved_indices = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        parts = pa.concat_arrays([letter_ids, remainder_ids]).take(interleaved_indices)
        return _concat_lists(parts, np.arange(0, len(parts) + 1, 2))


class TokenIdCache:
    """Caches token ids by string, and is cleared whenever it exceeds ``_REMEMBERED_BYTES``."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self._encode = encode
        self._forget()

    def look_up(self, strings: pa.Array) -> pa.ListArray:
        """Return the token ids of each string, encoding and caching any misses."""
        if self._strings.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        dict_array = strings.dictionary_encode()
        cache_indices = self._places(dict_array.dictionary)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._strings) + np.arange(len(misses))
        self._learn(dict_array.dictionary.take(misses))
        return self._ids.take(cache_indices[dict_array.indices.to_numpy()])

    def _places(self, keys: pa.Array) -> np.ndarray:
        """Return each distinct key's cache index, or -1. The hash table holds only these keys."""
        key_indices = pc.index_in(self._strings, keys).fill_null(-1).to_numpy()
        cache_indices = np.full(len(keys), -1)
        hits = np.flatnonzero(key_indices >= 0)
        cache_indices[key_indices[hits]] = hits
        return cache_indices

    def _learn(self, new_strings: pa.Array) -> None:
        id_arrays = [self._ids]
        for start in range(0, len(new_strings), _WORDS_PER_BATCH):
            batch = new_strings[start : start + _WORDS_PER_BATCH].to_numpy(
                zero_copy_only=False
            )
            id_arrays.append(pa.array(list(map(self._encode, batch)), _TOKEN_IDS_TYPE))
        self._strings = pa.concat_arrays([self._strings, new_strings])
        self._ids = pa.concat_arrays(id_arrays)

    def _forget(self) -> None:
        self._strings, self._ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )


def _ids_of(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _make_letter_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Build an encoder for runs of ``_LETTERS`` that precomputes each letter's normalized form."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model

    def normalize_letter(letter: str) -> str:
        normalized = letter if normalizer is None else normalizer.normalize_str(letter)
        pieces = (
            [(normalized, None)]
            if pre_tokenizer is None
            else pre_tokenizer.pre_tokenize_str(normalized)
        )
        return "".join(piece for piece, _ in pieces)

    translation_table = {ord(letter): normalize_letter(letter) for letter in _LETTERS}
    return lambda letters: [
        token.id for token in model.tokenize(letters.translate(translation_table))
    ]


def _concat_lists(lists: pa.ListArray, offsets: pa.Array | np.ndarray) -> pa.ListArray:
    """Concatenate the ``lists`` between each pair of consecutive ``offsets`` into one list."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
