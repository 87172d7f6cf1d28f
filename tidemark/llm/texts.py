"""Text column expressions and n-gram hashing utilities shared by several operators."""

import re
import string
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from typing import Any, AnyStr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tidemark.runtime import session_settings

# Words are delimited by ASCII whitespace only, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

# Features use many times the memory of their text, so long texts are processed in chunks.
CHUNK_LENGTH = 1 << 18

_WHITESPACE_BYTES_RE = re.compile(WHITESPACE_PATTERN.encode())

# The 64-bit golden ratio: an odd multiplier that spreads low bits over the whole word.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def corpus_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def limit_batch_size(
    spark: SparkSession, megabytes: int = 8
) -> AbstractContextManager[None]:
    """Temporarily cap batch sizes so Spark does not hold thousands of texts in memory at once."""
    settings = {
        "spark.sql.execution.arrow.maxBytesPerBatch": f"{megabytes}m",
        "spark.sql.parquet.columnarReaderBatchSize": "256",
    }
    return session_settings(spark, settings)


def apply_text_udf(func: Callable[[bytes], Any], returns: str) -> Column:
    """Apply ``func`` to each row's ``text_bytes`` as an Arrow UDF with SQL type ``returns``."""
    data_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(data_type)

    @F.arrow_udf(data_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    return text_udf(text_bytes())


def decode_utf8(text: bytes) -> str:
    """Decode UTF-8, substituting the replacement character for invalid bytes."""
    return text.decode(errors="replace")


def chunks(text: AnyStr, gap: re.Pattern = _WHITESPACE_BYTES_RE) -> Iterator[AnyStr]:
    """Yield the text in one or more chunks, splitting only after the word delimiter ``gap``."""
    start = 0
    while delimiter := gap.search(text, start + CHUNK_LENGTH):
        yield text[start : delimiter.end()]
        start = delimiter.end()
    yield text[start:]


def encode_word_ids(text: bytes) -> np.ndarray:
    """Dictionary-encode the words of a text as zero-based integer ids."""
    trimmed = pa.array(filter(None, [text.strip()]), pa.binary()).view(pa.string())
    return (
        pc.ascii_split_whitespace(trimmed).values.dictionary_encode().indices.to_numpy()
    )


def chunked_ngram_hashes(
    text: AnyStr, to_symbols: Callable[[AnyStr], np.ndarray], lengths: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield ``ngram_hashes`` for all ``lengths``, grouped by the chunk each n-gram starts in."""
    for start in range(0, len(text), CHUNK_LENGTH):
        symbols = to_symbols(text[start : start + CHUNK_LENGTH + max(lengths) - 1])
        yield np.concatenate(
            [ngram_hashes(symbols, length)[:CHUNK_LENGTH] for length in lengths]
        )


def ngram_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` symbols, preserving the input dtype (uint32 or uint64)."""
    hashes, hashed_length = _mix_bits(symbols + 1), 1
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        hashes = _mix_bits(hashes[:-step] * 31 + hashes[step:])
        hashed_length += step
    return hashes


def byte_symbols(text: bytes) -> np.ndarray:
    """Return the bytes of a text as symbols for ``ngram_hashes``."""
    return np.frombuffer(text, np.uint8).astype(np.uint32)


def code_points(characters: str) -> np.ndarray:
    """Return the code points of a string as symbols for ``ngram_hashes``."""
    return np.frombuffer(characters.encode("utf-32-le"), "<u4")


def _mix_bits(values: np.ndarray) -> np.ndarray:
    bits = 8 * values.itemsize
    values *= _GOLDEN_RATIO_64 >> (64 - bits)
    values ^= values >> (bits // 2)
    return values
