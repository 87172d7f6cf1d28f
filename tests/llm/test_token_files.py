import struct
from itertools import accumulate
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm import corpora
from tests.llm.corpora import documents, generate_text, to_sorted_records
from tests.work import recorded_work
from tidemark.llm import queries, tokenizing
from tidemark.llm.corpus import read_documents
from tidemark.llm.token_files import (
    ShardLayout,
    read_shard_table,
    read_token_files,
    read_token_range,
    write_token_files,
)

TEXTS = [generate_text(20 + seed % 90, seed) for seed in range(1500)]
SMALL_SIZE_OPTIONS = {
    "shard_text_bytes": 50_000,
    "row_group_bytes": 8_000,
    "page_rows": 16,
}
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        *" \t\n\x0b\x1c\x85\xa0'sS.,?<_éßµªÿÐΣ1İ\N{COMBINING ACUTE ACCENT}",
        "<|endoftext|>",
        "it's",
    ]
)


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir) -> str:
    return str(tokenizer_dir / queries.TOKENIZER_NAME)


def encode_reference(tokenizer_file: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_tokenizer(tokenizer_dir, name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2_000)
    tokenizer_json = (tokenizer_dir / name).read_text()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = tokenizing.TextEncoder(tokenizer_json)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=3)).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected

    assert_encodings_match()


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def written(request, spark, tokenizer_file, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens")
    docs_df = documents(spark, TEXTS).repartition(5)
    write_token_files(
        docs_df,
        str(output_dir),
        tokenizer_file,
        1,
        ShardLayout(request.param, **SMALL_SIZE_OPTIONS),
    )
    return output_dir, request.param


def test_round_trip_preserves_tokens_and_offsets_across_shards(
    spark, tokenizer_file, written
):
    rows = to_sorted_records(read_token_files(spark, str(written[0])))
    expected = encode_reference(tokenizer_file, TEXTS)
    assert [row["token_ids"] for row in rows] == expected
    assert [row["start"] for row in rows] == [0, *accumulate(map(len, expected))][:-1]
    assert read_shard_table(spark, str(written[0])).count() > 8


def test_duplicate_rows_are_split_across_shards(spark, tokenizer_file, tmp_path):
    docs_df = spark.range(4_000, numPartitions=8).selectExpr(
        "7L AS doc_id", "'one two' AS text"
    )
    write_token_files(
        docs_df, str(tmp_path), tokenizer_file, 1, ShardLayout(shard_text_bytes=4_000)
    )
    assert (
        max(shard.n_docs for shard in read_shard_table(spark, str(tmp_path)).collect())
        <= 1_500
    )
    starts = sorted(
        row.start for row in read_token_files(spark, str(tmp_path)).collect()
    )
    assert starts == list(range(0, 12_000, 3))


def test_parquet_files_are_sorted_encoded_and_indexed(written):
    output_dir, encoding = written
    files = [pq.ParquetFile(path) for path in sorted(output_dir.glob("tokens/part-*"))]
    assert [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ] == list(range(1500))
    assert max(file.num_row_groups for file in files) > 1
    id_metadata, token_metadata = (
        files[0].metadata.row_group(0).column(i) for i in (0, 4)
    )
    assert (
        "DELTA_BINARY_PACKED" in id_metadata.encodings and id_metadata.has_column_index
    )
    expected_encoding = {
        "dictionary": "RLE_DICTIONARY",
        "delta": "DELTA_BINARY_PACKED",
    }[encoding]
    assert (
        expected_encoding in token_metadata.encodings
        and token_metadata.has_offset_index
    )


def test_reads_use_predicate_pushdown_and_column_pruning(
    spark, tokenizer_file, written, capsys
):
    tokens_df = read_token_files(spark, str(written[0]))
    filtered_df = tokens_df.where("doc_id = 777")
    assert [filtered_df.first().token_ids] == encode_reference(
        tokenizer_file, [TEXTS[777]]
    )
    filtered_df.drop("token_ids").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,777)" in plan and "token_ids" not in plan


def test_read_token_range_skips_irrelevant_pages(spark, tokenizer_file, written):
    all_token_ids = sum(encode_reference(tokenizer_file, TEXTS), [])
    output_dir = str(written[0])
    shard_boundary = (
        read_shard_table(spark, output_dir).where("shard = 3").first().shard_start
    )
    for start, end in [
        (shard_boundary - 700, shard_boundary + 300),
        (len(all_token_ids) - 5, 10**12),
        (10**9, 10**12),
    ]:
        with recorded_work(spark) as metrics:
            rows = to_sorted_records(
                read_token_range(spark, output_dir, start, end), "start"
            )
            assert (
                sum((row["token_ids"] for row in rows), []) == all_token_ids[start:end]
            )
            assert metrics.rows_read < 100


def test_write_fails_if_output_already_exists(spark, tokenizer_file, written):
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, ["a"]), str(written[0]), tokenizer_file, 1)


def test_handles_edge_case_rows_and_empty_input(spark, tokenizer_file, tmp_path):
    write_token_files(
        corpora.make_edge_case_documents(spark),
        str(tmp_path / "odd"),
        tokenizer_file,
        1,
    )
    rows = to_sorted_records(read_token_files(spark, str(tmp_path / "odd")), "start")
    doc_ids, texts, *_ = zip(
        *[corpora.EDGE_CASE_ROWS[-1], *corpora.EDGE_CASE_ROWS[:-1]]
    )
    assert [row["doc_id"] for row in rows] == list(doc_ids)
    assert [row["token_ids"] for row in rows] == encode_reference(tokenizer_file, texts)
    write_token_files(
        corpora.make_empty_documents(spark), str(tmp_path / "none"), tokenizer_file, 1
    )
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []


def test_query_digests_match_reference_encoding(spark, corpus_dir, tokenizer_file):
    texts = corpora.column(read_documents(spark, corpus_dir), "text")
    expected = [
        (len(ids), crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for ids in encode_reference(tokenizer_file, texts)
    ]
    rows = to_sorted_records(queries.token_digests(spark, corpus_dir))
    assert [(row["n_tokens"], row["ids_crc32"]) for row in rows] == expected
