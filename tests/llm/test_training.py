from zlib import crc32

import pytest

from tests.llm.corpora import column, make_labelled_dfs, make_edge_case_documents
from tidemark.llm.training import SampleLimits, draw_stratified_sample, in_fold

EXAMPLES = [(f"text number {i:04}", int(i % 50 == 0)) for i in range(1000)]


def test_folds_are_assigned_by_crc32_of_doc_id(spark):
    docs_df = make_edge_case_documents(spark).withColumn("held", in_fold(1, 3))
    expected = [
        crc32(str(doc_id).encode()) % 3 == 1 for doc_id in (1, 2, 3, 4, 5, 5, 6, 7)
    ]
    assert column(docs_df, "held") == [*expected, False]


def test_minority_class_is_fully_sampled_and_reweighted(spark):
    docs_df, labels_df = make_labelled_dfs(spark, EXAMPLES)
    sample = draw_stratified_sample(docs_df, labels_df, SampleLimits(documents=100))
    assert len(sample.examples) == 100 and sample.labels.sum() == 20
    assert sample.weights @ sample.labels / 100 == pytest.approx(0.02)
    repartitioned_sample = draw_stratified_sample(
        docs_df.repartition(3), labels_df.repartition(5), SampleLimits(documents=100)
    )
    assert repartitioned_sample.examples == sample.examples


def test_sample_respects_byte_limit_without_truncating_texts(spark):
    docs_df, labels_df = make_labelled_dfs(spark, [*EXAMPLES, ("long " * 100, 1)])
    sample = draw_stratified_sample(docs_df, labels_df, SampleLimits(text_bytes=165))
    assert list(map(len, sample.examples)) == [16] * 10


def test_sample_deduplicates_texts_and_drops_null_labels(spark):
    docs_df, labels_df = make_labelled_dfs(
        spark, [("same", 1)] * 5 + [("unlabelled", None), (None, 0)]
    )
    assert sorted(
        draw_stratified_sample(
            docs_df, labels_df.union(labels_df), SampleLimits()
        ).examples
    ) == [b"", b"same"]
