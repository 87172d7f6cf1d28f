"""Regime fitting holds many matrices in memory, so it must run on small panels."""

from tests.builders import make_prices_df, generate_random_walks
from tidemark.models import regimes
from tidemark.operators.returns import daily_returns


def test_regime_fit_limits_series_per_panel(spark, monkeypatch):
    original_label_panel = regimes._label_panel

    def label_panel_with_size_check(panel):
        if len(panel.tickers) > 256:
            raise MemoryError(f"{len(panel.tickers)} series at once")
        return original_label_panel(panel)

    monkeypatch.setattr(regimes, "_label_panel", label_panel_with_size_check)
    prices = make_prices_df(spark, **generate_random_walks(600, 4)).coalesce(1)
    assert len(regimes.volatility_regimes(daily_returns(prices)).collect()) == 600 * 3
