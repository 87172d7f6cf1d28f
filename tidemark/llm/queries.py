"""Predefined queries that run the corpus operators on a data directory with production settings."""

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.collocations import mine_collocations
from tidemark.llm.corpus import read_benchmark, read_documents, read_labels, read_pages
from tidemark.llm.decontamination import with_benchmark_matches
from tidemark.llm.language_id import fit_language_model, with_language
from tidemark.llm.mixing import cyclic_weights, plan_mix
from tidemark.llm.packing import PackingConfig, tokenize_into_pieces, with_placements
from tidemark.llm.passage_dedup import with_repeats_removed
from tidemark.llm.periodic_runs import with_periodic_runs
from tidemark.llm.quality_classifier import fit_quality_classifier, with_quality_score
from tidemark.llm.quality_rules import learn_quality_rules, with_quality_verdict
from tidemark.llm.simhash import near_duplicate_groups
from tidemark.llm.texts import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    limit_batch_size,
    text_bytes,
)
from tidemark.llm.token_files import read_token_files, token_checksum, write_token_files
from tidemark.llm.toxicity import (
    DOCUMENT_TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity_model,
    with_toxicity,
)
from tidemark.llm.training import in_fold
from tidemark.llm.url_filter import ALLOW, BLOCK, create_url_rules, with_url_verdict
from tidemark.runtime import new_run_folder
from tidemark.sources.parquet import stage

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHT_CYCLE = (1, 2, 3)
QUALITY_THRESHOLD = 0.3
TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER_NAME = "byte_bpe_50k.json"
PACKING_END_ID = 2
SEQUENCE_TOKENS = 1_024

# The fold held out from each model's training for evaluation, as (fold index, number of folds).
LANGUAGE_TEST_FOLD = (2, 4)
QUALITY_TEST_FOLD = (0, 5)
TOXICITY_TEST_FOLD = (1, 3)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base and learned rules."""
    docs = _read_texts(spark, data_dir)
    labels = read_labels(spark, data_dir).withColumnRenamed("quality", "label")
    return with_quality_verdict(docs, learn_quality_rules(docs, labels)).drop("text")


TEXT_COUNTS_SQL = f"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '{WORD_PATTERN}') AS words,
               [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')]
                   AS lines
        FROM documents
    ),
    repeats AS (
        SELECT doc_id, run.place
        FROM (
            SELECT doc_id, unnest([
                {{'place': n, 'words': array_to_string(words[n:n + 4], ' ')}}
                FOR n IN range(1, len(words) - 3)
            ]) AS run
            FROM split
        )
        QUALIFY count(*) OVER (PARTITION BY doc_id, run.words) > 1
    ),
    covered AS (
        SELECT doc_id, count(DISTINCT word) AS repeated
        FROM (SELECT doc_id, unnest(range(place, place + 5)) AS word FROM repeats) GROUP BY ALL
    )
    SELECT doc_id, len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeated, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM split LEFT JOIN covered USING (doc_id)
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule and allow/block verdict."""
    pages = read_pages(spark, data_dir).select("page_id", "url")
    return with_url_verdict(pages, create_url_rules(spark, URL_RULES)).drop("url")


URL_VERDICTS_SQL = f"""
    WITH rules(ruling, domain, start) AS (VALUES {", ".join(map(str, URL_RULES))}),
    parts AS (
        SELECT page_id, lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT DISTINCT ON (page_id)
           page_id, host, path, domain || start AS rule, coalesce(ruling, 'allow') AS verdict
    FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
    ORDER BY length(rule) DESC
"""


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and return each document's location, length and checksum."""
    return export_tokens(
        _read_texts(spark, data_dir), new_run_folder(spark, "token-files")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and confidence score."""
    docs = _read_texts(spark, data_dir)
    labels = _training_labels(
        read_documents(spark, data_dir), "lang", LANGUAGE_TEST_FOLD
    )
    return with_language(docs, fit_language_model(docs, labels)).select(
        "doc_id",
        in_fold(*LANGUAGE_TEST_FOLD).alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of the sources."""
    docs = read_documents(spark, data_dir)
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


MIX_TARGETS_SQL = f"""
    WITH RECURSIVE sized AS (
        SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}')) AS size
        FROM documents
    ),
    sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
               1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 AS weight
        FROM sized GROUP BY source
    ),
    levels(step, level) AS (
        SELECT 0, 0e0
        UNION ALL
        SELECT step + 1, (
            SELECT sum(source_size - if(weight * level > 3 * source_size, 3 * source_size, 0))
                   / sum(if(weight * level > 3 * source_size, 0, weight))
            FROM sources
        )
        FROM levels WHERE step <= (SELECT count(*) FROM sources)
    )
    SELECT doc_id, size, source_size,
           least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
    FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted probability of being high quality."""
    docs = _read_texts(spark, data_dir)
    labels = _training_labels(
        read_labels(spark, data_dir), "quality", QUALITY_TEST_FOLD
    )
    scored = with_quality_score(docs, fit_quality_classifier(docs, labels))
    return scored.select(
        *_prediction_columns(
            F.col("quality_score"), QUALITY_THRESHOLD, QUALITY_TEST_FOLD
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag and match locations."""
    docs = with_benchmark_matches(
        _read_texts(spark, data_dir), read_benchmark(spark, data_dir)
    )
    contaminated = (F.size("benchmark_matches") > 0).alias("contaminated")
    return docs.select("doc_id", contaminated, "benchmark_matches")


VERBATIM_LEAKS_SQL = """
    SELECT DISTINCT doc_id FROM documents JOIN benchmark ON contains(documents.text, benchmark.text)
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and flagged sentences."""
    scored = with_toxicity(
        _read_texts(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    prediction_cols = _prediction_columns(
        F.col("toxicity"), DOCUMENT_TOXICITY_THRESHOLD, TOXICITY_TEST_FOLD
    )
    return scored.select(*prediction_cols, "toxic_sentences")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier ones, and a hash of the remainder."""
    num_bytes = F.length(text_bytes()).cast("long")
    return with_repeats_removed(_read_texts(spark, data_dir)).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest ID in its near-duplicate group."""
    groups = near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigrams and trigrams per language, ranked by association score."""
    column_aliases = {"count": "a", "left_count": "l", "right_count": "r", "words": "n"}
    top_phrases = mine_collocations(read_documents(spark, data_dir)).withColumnsRenamed(
        column_aliases
    )
    return top_phrases.select(
        "lang", "rank", "phrase", *column_aliases.values(), "score", "path_words"
    )


COLLOCATIONS_SQL = rf"""
    WITH pieces AS (
        SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS w
        FROM (
            SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
                translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
                '[.,;:!?\x0A-\x0D]'
            )) AS piece
            FROM documents
        )
    ),
    counts AS (
        SELECT lang, words, count(*) AS a
        FROM (
            SELECT lang, unnest(flatten([
                [w[i:i + more] FOR i IN range(1, len(w) - more + 1)] FOR more IN range(3)
            ])) AS words
            FROM pieces
        )
        GROUP BY ALL
    ),
    candidates AS (FROM counts WHERE len(words) > 1 AND a >= 10),
    inside AS (SELECT lang, unnest([words[:-2], words[2:]]) AS words, a FROM candidates),
    scored AS (
        SELECT DISTINCT ON (c.lang, c.words) c.lang, c.words, c.a, l.a AS l, r.a AS r,
               (1000000 * c.a::HUGEINT * c.a // (l.a::HUGEINT * r.a))::BIGINT AS score
        FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM candidates) c
        JOIN counts l ON l.lang = c.lang AND l.words = c.words[:cut]
        JOIN counts r ON r.lang = c.lang AND r.words = c.words[cut + 1:]
        ORDER BY score, cut
    ),
    standing AS (
        SELECT *, array_to_string(words, ' ') AS phrase FROM scored s
        ANTI JOIN inside i ON i.lang = s.lang AND i.words = s.words AND 2 * i.a >= s.a
    ),
    sizes AS (SELECT lang, sum(a)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang)
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
           phrase, a, l, r, n, score
    FROM standing JOIN sizes USING (lang) QUALIFY rank <= 2000
"""


def looping_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of each document's periodic runs and a hash of its collapsed text."""
    return summarize_runs(_read_texts(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece within 1,024-token training sequences."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER_NAME)
    docs = _read_texts(spark, data_dir)
    pieces = tokenize_into_pieces(docs, tokenizer_file, PACKING_END_ID, SEQUENCE_TOKENS)
    digests = pieces.withColumn("ids_crc32", token_checksum("token_ids")).drop(
        "token_ids"
    )
    return with_placements(digests, PackingConfig(SEQUENCE_TOKENS))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, most repeated run, and hashes of runs and collapsed text.

    Ties on the repetition count go to the first run. If a document has no runs, the four columns
    describing that run are null.
    """

    def max_by_exponent(best: Column, run: Column) -> Column:
        keep_best = best["length"] * run["period"] >= run["length"] * best["period"]
        return F.when(keep_best, best).otherwise(run)

    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")
        )

    irregular_whitespace = rf"[\x09-\x0D]{WHITESPACE_PATTERN}*| {WHITESPACE_PATTERN}+"
    normalized_text = F.trim(
        F.regexp_replace(F.nvl("collapsed_text", F.lit("")), irregular_whitespace, " ")
    )
    docs_with_runs = with_periodic_runs(docs.select("doc_id", "text"))
    return docs_with_runs.withColumn(
        "best", F.aggregate("runs", F.get("runs", 0), max_by_exponent)
    ).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2(normalized_text, 256).alias("collapsed_sha256"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the test fold."""
    labels = _training_labels(read_labels(spark, data_dir), "toxic", TOXICITY_TEST_FOLD)
    return fit_toxicity_model(_read_texts(spark, data_dir), labels)


def export_tokens(
    docs: DataFrame, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as token files in ``folder``, then read them back to summarize each document.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    write_token_files(docs, folder, tokenizer_file, END_OF_DOCUMENT_ID)
    return summarize_token_files(docs.sparkSession, folder)


def summarize_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the location, length and checksum of each document in a folder of token files."""
    tokens = read_token_files(spark, folder)
    with limit_batch_size(spark):
        return stage(
            tokens.withColumn("ids_crc32", token_checksum("token_ids")).drop(
                "token_ids"
            )
        )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _training_labels(
    df: DataFrame, label_col: str, test_fold: tuple[int, int]
) -> DataFrame:
    return df.where(~in_fold(*test_fold)).select(
        "doc_id", F.col(label_col).alias("label")
    )


def _prediction_columns(
    score: Column, threshold: float, test_fold: tuple[int, int]
) -> list[Column]:
    return [
        F.col("doc_id"),
        in_fold(*test_fold).alias("held_out"),
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
    ]
