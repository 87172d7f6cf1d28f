import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_empty_documents,
    make_edge_case_documents,
    generate_text,
    run_sql,
    table,
)
from tidemark.llm import gram_tallies, queries
from tidemark.llm.collocations import (
    CollocationConfig,
    mine_collocations,
    rank_collocations,
)
from tidemark.llm.phrase_graph import PhraseGraph, build_phrase_graph, compact_paths

TEXT_SCHEMA = "lang string, text string"
EDGE_SCHEMA = "lang string, phrase string, count long"
RESULT_COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "words",
    "score",
)


def count_phrases_reference(rows, max_length: int) -> Counter:
    counts = Counter()
    for lang, text in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split("[.,;:!?\x0a-\x0d]", lowercased):
            words = re.findall("[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_length, len(words)) + 1):
                    counts["und" if lang is None else lang, *words[start:end]] += 1
    return counts


def mine_collocations_reference(rows, config: CollocationConfig) -> list[tuple]:
    counts = count_phrases_reference(rows, config.longest)
    candidates = {
        key: n for key, n in counts.items() if len(key) > 2 and n >= config.min_count
    }
    nested = {
        subphrase
        for (lang, *words), n in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + (start > 0))
        if 100 * n
        >= config.nested_percent * counts[subphrase := (lang, *words[start:end])]
    }
    scored = []
    for lang, *words in candidates.keys() - nested:
        n = counts[lang, *words]
        splits = [
            (counts[lang, *words[:k]], counts[lang, *words[k:]])
            for k in range(1, len(words))
        ]
        scores = [10**6 * n * n // (left * right) for left, right in splits]
        scored.append(
            (
                -min(scores),
                -n,
                " ".join(words),
                lang,
                *splits[scores.index(min(scores))],
            )
        )
    ranks, ranked = Counter(), []
    for score, n, phrase, lang, left, right in sorted(scored):
        ranks[lang] += 1
        ranked.append(
            (lang, ranks[lang], phrase, -n, left, right, counts[lang,], -score)
        )
    return sorted(row for row in ranked if row[1] <= config.top)


def collect_results(df) -> list[tuple]:
    return sorted(map(tuple, df.select(*RESULT_COLUMNS).collect()))


def generate_random_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "x\x00",
        "\N{GRINNING FACE}",
        "\uffff",
        "c\N{NO-BREAK SPACE}",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", "\n", "\x0b", "?!"]

    def generate_random_text() -> str:
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(90))
        )

    return [
        (rng.choice(["en", "und", None, "", "a b\n"]), generate_random_text())
        for _ in range(60)
    ]


@pytest.mark.parametrize(
    ("longest", "min_count", "slab_bytes"), [(2, 1, 4_000), (4, 3, 50)]
)
def test_phrase_graph_counts_match_reference_for_all_lengths(
    spark, longest, min_count, slab_bytes
):
    rows = generate_random_rows(longest) + [("en", generate_text(60, seed=1))] * 3
    graph = build_phrase_graph(
        table(spark, TEXT_SCHEMA, rows), longest, min_count, slab_bytes
    )
    counts = count_phrases_reference(rows, longest)
    actual = [
        ((row.lang, *row.phrase.split(" ")), row["count"])
        for row in graph.phrases.collect()
    ]
    assert sorted(actual) == sorted(
        item for item in counts.items() if item[0][1:] and item[1] >= min_count
    )
    assert dict(graph.totals.collect()) == {
        key[0]: n for key, n in counts.items() if not key[1:]
    }


@pytest.mark.parametrize(
    "mining", [CollocationConfig(3, 2, 50, 25), CollocationConfig(4, 2, 70, 1_000)]
)
def test_collocations_match_reference_including_ties(spark, mining):
    rows = generate_random_rows(seed=7)
    expected = mine_collocations_reference(rows, mining)
    assert len({row[-1] for row in expected}) < len(expected)
    assert (
        collect_results(mine_collocations(table(spark, TEXT_SCHEMA, rows), mining))
        == expected
    )


def test_path_compaction_stops_at_branches_and_weight_changes(spark):
    chain = [f"w{i}" for i in range(150)]
    edges = [("en", " ".join(chain[start : start + 3]), 5) for start in range(148)]
    edges += [("de", "w1 w2 w3", 5), ("en", "z z z", 9)]
    edges += [
        ("en", "a b c", 2),
        ("en", "b c d", 2),
        ("en", "c d e", 2),
        ("en", "c d f", 2),
    ]
    edges += [("en", "d f g", 2), ("en", "f g h", 3)]
    cycle_edges = [("fr", "p q r", 4), ("fr", "q r p", 4), ("fr", "r p q", 4)]
    *paths, cycle_path = sorted(
        map(
            tuple,
            compact_paths(table(spark, EDGE_SCHEMA, edges + cycle_edges), 2).collect(),
        )
    )
    assert paths == [
        ("de", "w1 w2 w3", 5),
        ("en", "a b c d", 2),
        ("en", "c d e", 2),
        ("en", "c d f g", 2),
        ("en", "f g h", 3),
        ("en", " ".join(chain), 5),
        ("en", "z z z", 9),
    ]
    assert cycle_path[1] in ("p q r p q", "q r p q r", "r p q r p")


def test_scores_are_exact_beyond_64_bits(spark):
    large_count = 10**15
    counts = [
        ("en", "a b", large_count),
        ("en", "a", large_count + 1),
        ("en", "b", large_count),
    ]
    phrases_df = table(spark, EDGE_SCHEMA, counts).withColumn("path_words", F.lit(2))
    graph = PhraseGraph(
        phrases_df,
        phrases_df,
        table(spark, "lang string, words long", [("en", 3 * large_count)]),
    )
    assert collect_results(rank_collocations(graph)) == [
        (
            "en",
            1,
            "a b",
            large_count,
            large_count + 1,
            large_count,
            3 * large_count,
            999_999,
        )
    ]


def test_hot_bigram_prefix_does_not_skew_buckets(spark):
    rows = [
        ("en", " ".join(f"of the w{row}x{n}" for n in range(300))) for row in range(20)
    ]
    packets_df = gram_tallies.count_ngram_packets(
        table(spark, TEXT_SCHEMA, rows), 3, 16, 10_000
    )
    sizes = [
        size
        for _, size in packets_df.groupBy("bucket")
        .agg(F.sum(F.size("counts")))
        .collect()
    ]
    assert len(sizes) == 16 and max(sizes) < 1.3 * min(sizes)


def test_packets_stay_large_as_bucket_count_grows(spark, monkeypatch):
    monkeypatch.setattr(gram_tallies, "FAN_OUT", 32)
    rows = [("en", " ".join(f"w{row}x{n}" for n in range(1_000))) for row in range(30)]

    def build_packets(num_buckets: int):
        return gram_tallies.count_ngram_packets(
            table(spark, TEXT_SCHEMA, rows), 3, num_buckets, 7_000
        )

    gathered_df = gram_tallies.gather(build_packets(32), 32, 32)
    assert (
        max(build_packets(32).count(), gathered_df.count())
        < build_packets(32 * 32).count() / 8
    )
    assert (
        gathered_df.select("bucket", F.spark_partition_id()).distinct().count()
        == 32 * 32
    )


def test_bucket_splitting_preserves_counts(spark, monkeypatch):
    monkeypatch.setattr(gram_tallies, "FAN_OUT", 2)
    rng = random.Random(3)
    config = CollocationConfig(min_count=3)
    rows = [
        (lang, " ".join(rng.choices("abcdefg.", k=400)))
        for lang in ("de", "en", None) * 3
    ]
    graph = build_phrase_graph(
        table(spark, TEXT_SCHEMA, rows), 3, config.min_count, slab_bytes=200
    )
    assert collect_results(
        rank_collocations(graph, config)
    ) == mine_collocations_reference(rows, config)


def test_handles_edge_case_rows(spark):
    expected = mine_collocations_reference(
        [(lang, text) for _, text, lang, *_ in EDGE_CASE_ROWS],
        CollocationConfig(min_count=2),
    )
    assert {row[0] for row in expected} == {"de", "en"}
    assert (
        collect_results(
            mine_collocations(
                make_edge_case_documents(spark), CollocationConfig(min_count=2)
            )
        )
        == expected
    )


def test_input_without_words_returns_no_rows(spark):
    assert mine_collocations(make_empty_documents(spark)).isEmpty()
    assert mine_collocations(
        table(spark, TEXT_SCHEMA, [("en", " .\t"), (None, None)])
    ).isEmpty()


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_sql(corpus_dir, queries.COLLOCATIONS_SQL)
    assert len(expected) > 1_000
    assert_same_rows(
        queries.collocations(spark, corpus_dir).drop("path_words"), expected
    )
