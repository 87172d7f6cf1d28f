import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle, islice

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import to_sorted_records, table
from tidemark.llm import mixing, queries
from tidemark.llm.apportionment import apportion, apportion_by_group
from tidemark.llm.mixing import MixConfig, cyclic_weights, mix_sources, plan_mix

# Number of documents per source. Documents average 50 words.
SOURCES = {"B": 400, "a": 10, "é": 60, None: 130}


def apportion_reference(votes: list[int], total_seats: int) -> list[int]:
    seats = [0] * len(votes)
    for _ in range(total_seats if any(votes) else 0):
        quotients = [
            Fraction(vote, 2 * allocated + 1) for vote, allocated in zip(votes, seats)
        ]
        seats[quotients.index(max(quotients))] += 1
    return seats


def test_apportionment_matches_sequential_sainte_lague(spark):
    rng = random.Random(4)
    cases = [([5, 5, 5], 4), ([0, 0], 3), ([7], 0), ([1000] + [14] * 40, 52)]
    for _ in range(150):
        votes = rng.choices([0, 1, 3, 9, 10, 57, 800], k=rng.randint(1, 12))
        cases.append((votes, rng.randint(0, 90)))
    rows = [
        (case_id, party, vote, total_seats)
        for case_id, (votes, total_seats) in enumerate(cases)
        for party, vote in enumerate(votes)
    ]
    parties_df = table(spark, "election int, party int, votes long, house long", rows)
    actual = sorted(apportion_by_group(parties_df, "party", ["election"]).collect())
    assert [row.seats for row in actual] == [
        n for case in cases for n in apportion_reference(*case)
    ]


@pytest.mark.usefixtures("many_slices")
def test_global_apportionment_handles_ties_across_partitions(spark):
    votes = [900, *random.Random(5).choices([0, 1, 3, 9, 14], k=300)]
    seats_df = apportion(
        table(spark, "party int, votes long", enumerate(votes)), "party", 500
    )
    assert [row.seats for row in sorted(seats_df.collect())] == apportion_reference(
        votes, 500
    )


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, count in SOURCES.items() for _ in range(count)]
    rows = [
        (
            doc_id,
            " ".join(f"{doc_id}/{word}" for word in range(20 + doc_id % 2 * 60)),
            source,
        )
        for doc_id, source in enumerate(sources)
    ]
    return table(spark, "doc_id long, text string, source string", rows)


@pytest.fixture(scope="module")
def weights(docs):
    return cyclic_weights(docs, (1, 2, 3))


@pytest.fixture(scope="module")
def plan(docs, weights) -> pd.DataFrame:
    return pd.DataFrame(to_sorted_records(plan_mix(docs, weights)))


def test_targets_are_iteratively_capped_and_met(plan):
    source_totals = plan.groupby("source", dropna=False).agg(
        {"target": "max", "taken": "sum"}
    )
    assert source_totals.target.tolist() == pytest.approx([9_750, 1_500, 9_000, 9_750])
    assert source_totals.taken.tolist() == pytest.approx(
        source_totals.target.tolist(), rel=0.002
    )


def test_upsampling_is_uniform_and_few_documents_are_truncated(plan):
    epochs = (plan.taken / plan["size"]).groupby(plan.source, dropna=False)
    assert epochs.max().max() == 3 and (epochs.max() - epochs.min()).max() <= 1
    assert (plan.taken % plan["size"] > 0).mean() < 0.12


def test_tiny_source_preserves_block_alignment_of_other_sources(spark, docs):
    docs = docs.union(
        table(spark, docs.schema.toDDL(), [(-1, "just three words", "tiny")])
    )
    config = MixConfig(block_words=64)
    sizes_df = mixing._materialize_doc_sizes(
        docs, mixing._count_shards(docs, config), config.seed
    )
    boundaries_df = mixing._find_shard_boundaries(
        sizes_df, cyclic_weights(docs, (1,)), config
    )
    shards = [row for row in boundaries_df.collect() if row.source.name == "B"]
    assert len(shards) > 5 and all(row.begin % 64 == 0 for row in shards)
    assert sum((row.end - row.begin) % 64 > 0 for row in shards) == 1
    assert sum(row.end - row.begin for row in shards) == pytest.approx(
        shards[0].target, abs=0.5
    )


@pytest.mark.parametrize("share", [0.4, 1.7])
def test_selection_matches_cyclic_word_scan_of_each_shard(docs, weights, share):
    config = MixConfig(share, block_words=16)
    sizes_df = mixing._materialize_doc_sizes(
        docs, mixing._count_shards(docs, config), config.seed
    )
    shard_words = defaultdict(list)
    expected = Counter()
    for row in sizes_df.orderBy("draw").collect():
        shard_words[row.source, row.shard] += [
            f"{row.row.doc_id}/{word}" for word in range(row.size)
        ]
    for bounds in mixing._find_shard_boundaries(sizes_df, weights, config).collect():
        expected.update(
            islice(
                cycle(shard_words[bounds.source, bounds.shard]),
                bounds.begin,
                bounds.end,
            )
        )
    texts = corpora.column(mix_sources(docs, weights, config), "text")
    assert Counter(" ".join(texts).split()) == expected


def test_plan_depends_on_seed_but_not_partitioning(docs, weights, plan, monkeypatch):
    monkeypatch.setattr(mixing, "_MAX_BROADCAST_BYTES", 0)
    assert (
        corpora.column(plan_mix(docs.repartition(7), weights), "taken")
        == plan.taken.tolist()
    )
    assert (
        corpora.column(plan_mix(docs, weights, MixConfig(seed=1)), "taken")
        != plan.taken.tolist()
    )


def test_mixed_corpus_contains_exactly_the_planned_words(docs, weights, plan):
    planned_words = [
        f"{row.doc_id}/{word}"
        for row in plan.itertuples()
        for span in row.spans
        for word in range(span["first_word"], span["first_word"] + span["words"])
    ]
    mixed_df = mix_sources(docs, weights)
    assert Counter(" ".join(corpora.column(mixed_df, "text")).split()) == Counter(
        planned_words
    )
    assert len(planned_words) == plan.taken.sum() and mixed_df.columns == docs.columns
    assert not any(
        keyword in corpora.get_physical_plan(mixed_df)
        for keyword in ("Python", "Arrow")
    )


@pytest.mark.usefixtures("many_slices")
def test_large_source_spans_partitions_and_unweighted_sources_are_excluded(spark, docs):
    weight_rows = [
        ("B", 1.0),
        ("B", 2.0),
        ("a", 0.0),
        ("é", float("nan")),
        ("absent", 5.0),
    ]
    plan_df = plan_mix(
        docs,
        table(spark, "source string, weight double", weight_rows),
        MixConfig(share=0.5),
    )
    plan_pdf = pd.DataFrame(
        to_sorted_records(plan_df.withColumn("task", F.spark_partition_id()))
    )
    assert plan_pdf[plan_pdf.source != "B"].taken.sum() == 0
    assert plan_pdf.taken.sum() == pytest.approx(15_000, rel=0.002)
    assert (
        plan_pdf[plan_pdf.source == "B"].task.value_counts(normalize=True).max() < 0.4
    )


def test_texts_are_shuffled_only_when_shards_exceed_broadcast_threshold(
    docs, weights, monkeypatch
):
    broadcast_df = mix_sources(docs, weights)
    monkeypatch.setattr(mixing, "_MAX_BROADCAST_BYTES", 0)
    shuffled_df = mix_sources(docs, weights)
    assert "hashpartitioning" not in corpora.get_physical_plan(broadcast_df)
    assert "hashpartitioning" in corpora.get_physical_plan(shuffled_df)
    assert Counter(broadcast_df.collect()) == Counter(shuffled_df.collect())


@pytest.mark.usefixtures("many_slices")
def test_source_of_duplicate_rows_meets_target_without_partition_skew(spark):
    rows = [(1, "a b c d e f g", "hot")] * 3_000 + [
        (n, "h i j", "rest") for n in range(2, 900)
    ]
    docs = table(spark, "doc_id long, text string, source string", rows)
    weights = table(
        spark, "source string, weight double", [("hot", 3.0), ("rest", 1.0)]
    )
    plan_df = plan_mix(docs, weights).withColumn("task", F.spark_partition_id())
    hot_pdf = pd.DataFrame(to_sorted_records(plan_df)).query("source == 'hot'")
    assert (
        len(hot_pdf) == 3_000 and hot_pdf.task.value_counts(normalize=True).max() < 0.4
    )
    assert hot_pdf.taken.sum() == pytest.approx(hot_pdf.target.max(), abs=2)
    assert hot_pdf.taken.max() == 7 and (hot_pdf.taken % 7 > 0).sum() <= 2
    texts = corpora.column(mix_sources(docs, weights).where("source = 'hot'"), "text")
    span_lengths = [span["words"] for spans in hot_pdf.spans for span in spans]
    assert Counter(len(text.split()) for text in texts) == Counter(span_lengths)


def test_handles_edge_case_rows(spark):
    docs = corpora.make_edge_case_documents(spark)
    weights = cyclic_weights(docs, (1,))
    plan_rows = to_sorted_records(plan_mix(docs, weights))
    assert [row["size"] for row in plan_rows] == [0, 0, 0, 100_000, 40, 40, 40, 3, 30]
    assert [row["taken"] for row in plan_rows[:3] + plan_rows[4:8]] == [
        0,
        0,
        0,
        120,
        120,
        120,
        9,
    ]
    mixed_rows = to_sorted_records(mix_sources(docs, weights))
    assert [row["doc_id"] for row in mixed_rows].count(5) == 6
    assert all(
        row[name] == name
        for row in mixed_rows
        for name in corpora.CONFLICTING_COLUMN_NAMES
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no_rows", "no_words"])
def test_handles_empty_input_and_null_text(spark, rows):
    docs = table(spark, "doc_id long, text string, source string", rows)
    plan_rows = to_sorted_records(plan_mix(docs, cyclic_weights(docs, (1,))))
    assert [(row["target"], row["taken"]) for row in plan_rows] == [(0, 0)] * len(rows)


def test_sizes_and_targets_match_reference_sql(spark, corpus_dir):
    plan_df = queries.source_mix(spark, corpus_dir).drop("taken", "source", "spans")
    assert_same_rows(plan_df, corpora.run_sql(corpus_dir, queries.MIX_TARGETS_SQL))
