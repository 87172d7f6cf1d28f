"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing
the labels and the benchmark. All stages except the last preserve their input columns.

Every stage processes full texts, returns no rows for empty input, and accepts extra columns with
any name. A null id, language or source never causes a row to be dropped, and only the
deduplication stage collapses duplicate rows.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_benchmark, read_documents, read_labels
from tidemark.llm.decontamination import drop_contaminated
from tidemark.llm.mixing import cyclic_weights, mix_sources
from tidemark.llm.queries import (
    SOURCE_WEIGHT_CYCLE,
    summarize_token_files,
    export_tokens,
    train_toxicity_model,
)
from tidemark.llm.simhash import drop_near_duplicates
from tidemark.llm.token_files import has_token_files
from tidemark.llm.toxicity import drop_toxic
from tidemark.runtime import new_run_folder, releasing_shuffles, start_session
from tidemark.sources.files import Folder, MarkerLog, input_fingerprint
from tidemark.sources.generations import GenerationStore
from tidemark.sources.parquet import save

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``sf_dir``. Null and empty texts are kept."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, with the lowest id. Texts with no words form a cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, dropping empty texts.

    Returns one row per sampled copy, with ``n_chars`` recomputed from its text.
    """
    mixed_df = mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
    return mixed_df.withColumn("n_chars", F.length("text").cast("long"))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write token files and return each row's position, length, checksum and output ``folder``.

    A null or empty text is written as just the end-of-text token. If ``token_dir`` is not set, the
    files are written to a new run directory under the shared directory.
    """
    folder = Folder(spark, token_dir or new_run_folder(spark, "token-files"))
    # Reuse the token files if an interrupted run already completed them from the same input.
    source_log = MarkerLog(spark, folder.child("sources"))
    fingerprint = input_fingerprint(docs)
    if not has_token_files(spark, folder.path):
        source_log.append(fingerprint)
    elif docs.inputFiles() and source_log.entries()[-1:] == [[fingerprint]]:
        return summarize_token_files(spark, folder.path).withColumn(
            "folder", F.lit(folder.path)
        )
    return export_tokens(docs, folder.path).withColumn("folder", F.lit(folder.path))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing to Parquet after each one."""
    work_folder = Folder(spark, new_run_folder(spark, "pipeline"))
    work_folder.create()
    work_folder.remove_at_exit()
    return run_stages(spark, sf_dir, work_folder.path, STAGES)


def run_stages(
    spark: SparkSession, sf_dir: str, work_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run ``stages`` with checkpoints under ``work_dir``, resuming an interrupted run if any.

    Each stage's checkpoint replaces the one preceding its input, so at most two copies of the
    corpus exist at a time. Completed stages are reused only if the input files are unchanged.
    """
    inputs = [
        read(spark, sf_dir) for read in (read_documents, read_labels, read_benchmark)
    ]
    store = GenerationStore(spark, f"{work_dir}/{input_fingerprint(*inputs)}", kept=2)
    docs, num_completed = inputs[0], 0
    if latest := store.latest():
        docs = spark.read.parquet(f"{store.path(latest)}/rows")
        num_completed = latest.number
    for _, stage_fn in stages[num_completed:]:
        stage_df = stage_fn(spark, docs, sf_dir)
        generation = store.begin()
        with releasing_shuffles(spark):
            docs = save(stage_df, store.path(generation), "rows")
        store.publish(generation)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder of the documents, the labels and the benchmark"
    )
    parser.add_argument(
        "output", help="folder for the token files; a stopped run resumes there"
    )
    args = parser.parse_args(argv)
    stages = dict(STAGES, token_output=partial(write_tokens, token_dir=args.output))
    spark = start_session("corpus-pipeline")
    index_df = run_stages(
        spark, args.input, f"{args.output}/stages", list(stages.items())
    )
    index_df.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
