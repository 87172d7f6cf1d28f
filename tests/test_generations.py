"""Tests for atomically published outputs: the seven exports and the stored correlation matrix."""

import numpy as np
import pytest

from tests.builders import day, make_prices_df, to_sorted_tuples
from tidemark.cli import main
from tidemark.operators.correlation import correlation_matrix
from tidemark.operators.returns import daily_returns
from tidemark.sources.generations import (
    GenerationStore,
    NoEarlierGenerationError,
)


def make_prefixed_prices_df(spark, prefix: str):
    return make_prices_df(
        spark, **{f"{prefix}2": [3, 1, 2, 6], f"{prefix}1": [1, 2, 4, 2]}
    )


def generate_walks(num_tickers: int, num_days: int) -> dict[str, list]:
    log_returns = np.random.default_rng(num_days).normal(
        0, 0.02, (num_tickers, num_days)
    )
    return {
        f"T{i}": list(50 * np.exp(row.cumsum())) for i, row in enumerate(log_returns)
    }


def test_slots_rotate_without_overwriting_current_generation(spark, tmp_path):
    slots = []
    for retention in (3, 3, 3, 3, 3, 3, 2, 2, 2):
        generations = GenerationStore(spark, str(tmp_path), retention)
        assert (
            generations.begin("same")
            == generations.begin("same")
            != generations.begin()
        )
        generations.publish(generations.begin())
        slots.append(generations.current().slot)
    assert slots == [0, 1, 2, 0, 1, 2, 0, 1, 0] and generations.current().number == 9


def test_withdraw_rolls_back_one_generation_at_a_time(spark, tmp_path):
    generations = GenerationStore(spark, str(tmp_path), kept=4)
    for _ in range(3):
        generations.publish(generations.begin())
    assert generations.withdraw(3).number == generations.withdraw(3).number == 2
    for invalid_number in (1, 4):
        with pytest.raises(ValueError, match="2 is current"):
            generations.withdraw(invalid_number)

    generations.publish(generations.begin())
    assert (generations.current().number, generations.current().slot) == (4, 3)
    assert [generations.withdraw(number).number for number in (4, 2)] == [2, 1]
    with pytest.raises(NoEarlierGenerationError):
        generations.withdraw(1)


def test_cannot_roll_back_to_slot_overwritten_by_interrupted_run(spark, tmp_path):
    generations = GenerationStore(spark, str(tmp_path), kept=2)
    for _ in range(2):
        generations.publish(generations.begin())
    assert generations.previous().number == 1
    generations.begin()
    with pytest.raises(NoEarlierGenerationError):
        generations.withdraw(2)
    assert generations.current().number == 2
