from pathlib import Path

import corpus_pipeline
from tidemark.llm.__main__ import main
from tidemark.llm.token_files import read_token_files


def test_writes_output_to_directory_named_after_query(
    spark, corpus_dir, tmp_path, capsys
):
    main([corpus_dir, str(tmp_path), "benchmark_leaks"])
    assert capsys.readouterr().out == "benchmark_leaks: 1000 rows\n"
    assert spark.read.parquet(str(tmp_path / "benchmark_leaks")).count() == 1000


def test_pipeline_writes_token_files_to_output_directory(spark, corpus_dir, tmp_path):
    corpus_pipeline.main([str(Path(corpus_dir).with_name("sf0.001")), str(tmp_path)])
    assert read_token_files(spark, str(tmp_path)).count() > 100
