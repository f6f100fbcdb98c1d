"""Tests that every query expressible in SQL matches its reference SQL run on DuckDB."""

import pytest

from candlemill.queries import (
    cleaning,
    cleaning_sql,
    history,
    history_sql,
    indicators,
    indicators_sql,
    market,
    market_sql,
    reports,
    reports_sql,
    signals,
    signals_sql,
    streams,
    streams_sql,
    summaries,
    summaries_sql,
    trades,
    trades_sql,
    upkeep,
    upkeep_sql,
)
from tests.builders import LARGE_SCALE_SETTINGS, settings
from tests.comparison import assert_same_rows, run_sql
from tests.concurrency import started_together

SQL_BY_QUERY = {
    history.run_analysis: history_sql.HISTORY_REPORT,
    history.read_bars_csv: history_sql.CSV_BARS,
    history.load_and_preprocess: history_sql.PREPARED_BARS,
    history.single_series_indicators: history_sql.SERIES_INDICATORS,
    history.export_latest_indicators: history_sql.LATEST_ENRICHED_BARS,
    history.single_series_profile: history_sql.SERIES_PROFILE,
    history.csv_file_quality: history_sql.FILE_QUALITY,
    cleaning.positive_bars: cleaning_sql.POSITIVE_BARS,
    cleaning.validate_prices: cleaning_sql.CLEAN_BARS,
    cleaning.price_validation_report: cleaning_sql.PRICE_VALIDATION_REPORT,
    cleaning.volume_inlier_bars: cleaning_sql.VOLUME_INLIERS,
    cleaning.iterated_volume_clipping: cleaning_sql.CLIPPED_VOLUMES,
    cleaning.quarantine_bad_bars: cleaning_sql.REJECTED_BARS,
    cleaning.feed_gaps: cleaning_sql.FEED_GAPS,
    cleaning.local_price_spikes: cleaning_sql.PRICE_SPIKES,
    summaries.yearly_stats: summaries_sql.YEARLY_STATS,
    summaries.monthly_stats: summaries_sql.MONTHLY_STATS,
    summaries.daily_stats: summaries_sql.WEEKDAY_STATS,
    summaries.yearly_volatility: summaries_sql.YEARLY_VOLATILITY,
    summaries.volume_by_day: summaries_sql.WEEKDAY_VOLUMES,
    summaries.volume_price_correlation: summaries_sql.VOLUME_PRICE_CORRELATION,
    summaries.volume_profile: summaries_sql.VOLUME_PROFILE,
    summaries.volatility_summary: summaries_sql.VOLATILITY_SUMMARY,
    summaries.price_highlights: summaries_sql.PRICE_HIGHLIGHTS,
    summaries.calendar_rollup: summaries_sql.CALENDAR_ROLLUP,
    summaries.calendar_labels: summaries_sql.LABELLED_BAR_COUNTS,
    summaries.hour_weekday_seasonality: summaries_sql.HOUR_WEEKDAY_SEASONALITY,
    summaries.volume_at_price: summaries_sql.VOLUME_AT_PRICE,
    indicators.technical_indicators: indicators_sql.TECHNICAL_INDICATORS,
    indicators.price_gain_loss: indicators_sql.GAINS_AND_LOSSES,
    indicators.range_indicators: indicators_sql.RANGE_INDICATORS,
    indicators.on_balance_volume: indicators_sql.ON_BALANCE_VOLUME,
    indicators.intraday_vwap: indicators_sql.INTRADAY_VWAP,
    indicators.elapsed_time_averages: indicators_sql.ELAPSED_TIME_AVERAGES,
    indicators.daily_trend_on_bars: indicators_sql.DAILY_TREND_ON_BARS,
    indicators.local_calendar_fields: indicators_sql.LOCAL_CALENDAR_FIELDS,
    reports.summary_report: reports_sql.SUMMARY_REPORT,
    reports.export_bi_datasets: reports_sql.EXPORT_AUDIT,
    reports.latest_snapshot: reports_sql.LATEST_SNAPSHOT,
    reports.latest_bars_per_symbol: reports_sql.LATEST_BARS,
    reports.bollinger_chart_series: reports_sql.BOLLINGER_CHART,
    reports.macd_chart_series: reports_sql.MACD_CHART,
    reports.rsi_chart_series: reports_sql.RSI_CHART,
    reports.chart_downsample: reports_sql.DOWNSAMPLED_CHART,
    signals.macd_crossovers: signals_sql.MACD_CROSSOVERS,
    signals.bollinger_breakouts: signals_sql.BOLLINGER_BREAKOUTS,
    signals.rsi_zone_episodes: signals_sql.RSI_ZONE_EPISODES,
    signals.rsi_forward_returns: signals_sql.RSI_FORWARD_RETURNS,
    signals.sma_crossover_sweep: signals_sql.SMA_CROSSOVER_SWEEP,
    signals.volume_range_lead_lag: signals_sql.VOLUME_RANGE_LEAD_LAG,
    market.daily_close_gap_fill: market_sql.GAP_FILLED_CLOSES,
    market.market_breadth: market_sql.MARKET_BREADTH,
    market.daily_top_movers: market_sql.TOP_MOVERS,
    market.active_symbol_counts: market_sql.ACTIVE_SYMBOL_COUNTS,
    market.max_drawdown: market_sql.MAX_DRAWDOWN,
    market.monthly_return_volatility: market_sql.MONTHLY_RETURN_VOLATILITY,
    market.yearly_price_trend: market_sql.YEARLY_PRICE_TREND,
    market.benchmark_beta: market_sql.ROLLING_BETA,
    market.peer_correlations: market_sql.PEER_CORRELATIONS,
    market.correlation_clusters: market_sql.CORRELATION_CLUSTERS,
    trades.trades_to_minute_bars: trades_sql.MINUTE_BARS,
    trades.trades_with_bands: trades_sql.TRADES_WITH_BANDS,
    upkeep.deduplicate_bars: upkeep_sql.DEDUPLICATED_BARS,
    upkeep.resample_bars: upkeep_sql.RESAMPLED_BARS,
    upkeep.merge_bar_revisions: upkeep_sql.REVISED_BARS,
    upkeep.bar_version_history: upkeep_sql.VERSION_HISTORY,
    upkeep.incremental_indicator_refresh: upkeep_sql.REFRESHED_INDICATORS,
    streams.stream_csv_ingest: streams_sql.INGESTED_BARS,
    streams.stream_indicators: streams_sql.LIVE_INDICATORS,
    streams.stream_latest_snapshot: streams_sql.LIVE_SNAPSHOT,
    streams.stream_yearly_stats: streams_sql.LIVE_YEARLY_STATS,
    streams.stream_apply_revisions: streams_sql.CURRENT_CORRECTIONS,
    streams.stream_day_ticker: streams_sql.DAY_TICKER,
    streams.stream_volume_alerts: streams_sql.VOLUME_ALERTS,
    streams.stream_trade_bars: streams_sql.FIVE_MINUTE_BARS,
    streams.stream_trading_bursts: streams_sql.TRADING_BURSTS,
    streams.stream_off_range_trades: streams_sql.OFF_RANGE_TRADES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
class TestOnARealisticMarket:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, sample_market):
        def run_query(query):
            return query(spark, sample_market).toArrow()

        with started_together(request, "query", run_query) as futures:
            yield futures

    def test_query_matches_its_sql(self, results, sample_market, query):
        assert_same_rows(
            results[query].result(), run_sql(sample_market, SQL_BY_QUERY[query])
        )


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
class TestOnAnAwkwardMarketSplitAcrossTasks:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, awkward_market):
        def run_query(query):
            return query(spark, awkward_market).toArrow()

        with settings(spark, LARGE_SCALE_SETTINGS), started_together(
            request, "query", run_query
        ) as futures:
            yield futures

    def test_query_matches_its_sql(self, results, awkward_market, query):
        expected = run_sql(awkward_market, SQL_BY_QUERY[query])
        assert len(expected) > 0
        assert_same_rows(results[query].result(), expected)
