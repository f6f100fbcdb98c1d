"""Technical indicators defined as rolling columns.

Periods are measured in rows, not time, so windows span gaps in the data. There is no warm-up
period: the first rows of a series use a partial window. All moving averages are simple, including
those in MACD and RSI; see ``operators.smoothing`` for the exponential variants.
"""

from typing import NamedTuple

from candlemill.functions.rolling import (
    Rolling,
    derive_rolling,
    lag,
    trailing_agg,
    trailing_mean,
)

SMA_PERIODS = (7, 12, 14, 20, 26, 30, 90)
RSI_PERIODS = (14, 30)
OVERBOUGHT, OVERSOLD = 70, 30

PREV_CLOSE = lag("close").called("prev_close")
PRICE_CHANGE = derive_rolling("price_change", f"close - {PREV_CLOSE}", PREV_CLOSE)
GAIN = derive_rolling(
    "gain", f"IF({PRICE_CHANGE} > 0, {PRICE_CHANGE}, 0)", PRICE_CHANGE
)
LOSS = derive_rolling(
    "loss", f"IF({PRICE_CHANGE} < 0, -{PRICE_CHANGE}, 0)", PRICE_CHANGE
)

TRUE_RANGE = derive_rolling(
    "true_range",
    f"greatest(high - low, abs(high - {PREV_CLOSE}), abs(low - {PREV_CLOSE}))",
    PREV_CLOSE,
)


class BollingerBands(NamedTuple):
    """The upper, middle and lower Bollinger Bands."""

    upper: Rolling
    middle: Rolling
    lower: Rolling


class Macd(NamedTuple):
    """The components of the moving average convergence/divergence (MACD) indicator."""

    line: Rolling
    signal: Rolling
    histogram: Rolling


def sma(period: int) -> Rolling:
    """Return ``sma_<period>``, the simple moving average of the close."""
    return trailing_mean("close", period).called(f"sma_{period}")


def rolling_stddev(period: int = 20) -> Rolling:
    """Return ``stddev_<period>``, the sample standard deviation of the close.

    The value is null on the first row of a series.
    """
    return trailing_agg("stddev", "close", period).called(f"stddev_{period}")


def bollinger_bands(
    period: int = 20, num_stddevs: float = 2, prefix: str = "bb"
) -> BollingerBands:
    """Return the SMA with ``bb_upper`` and ``bb_lower`` at ``num_stddevs`` standard deviations."""
    middle = sma(period)
    stddev = rolling_stddev(period)
    upper = derive_rolling(
        f"{prefix}_upper", f"{middle} + {num_stddevs} * {stddev}", middle, stddev
    )
    lower = derive_rolling(
        f"{prefix}_lower", f"{middle} - {num_stddevs} * {stddev}", middle, stddev
    )
    return BollingerBands(upper, middle, lower)


def macd(fast: int = 12, slow: int = 26, signal: int = 9, prefix: str = "macd") -> Macd:
    """Return the MACD line, signal line and histogram.

    ``macd`` is the fast SMA minus the slow SMA, ``macd_signal`` is its moving average, and
    ``macd_hist`` is ``macd`` minus ``macd_signal``.
    """
    line = derive_rolling(prefix, f"{sma(fast)} - {sma(slow)}", sma(fast), sma(slow))
    signal_line = trailing_mean(line, signal).called(f"{prefix}_signal")
    return Macd(
        line,
        signal_line,
        derive_rolling(f"{prefix}_hist", f"{line} - {signal_line}", line, signal_line),
    )


def average_gain_loss(period: int = 14) -> tuple[Rolling, Rolling]:
    """Return ``avg_gain_<period>`` and ``avg_loss_<period>``.

    Rows without a gain or loss count as 0.
    """
    gain = trailing_mean(GAIN, period)
    loss = trailing_mean(LOSS, period)
    return gain.called(f"avg_gain_{period}"), loss.called(f"avg_loss_{period}")


def rsi_expr(gain: str, loss: str) -> str:
    """Return the RSI expression: gain as a percentage of gain plus loss, or 100 with no loss."""
    return f"IF({loss} > 0, 100 * ({gain} / ({gain} + {loss})), 100)"


def rsi(period: int = 14) -> Rolling:
    """Return ``rsi_<period>``, the relative strength index.

    The value is 100 on the first row of a series and when the price is flat across the window.
    """
    gain, loss = average_gain_loss(period)
    return derive_rolling(f"rsi_{period}", rsi_expr(gain.name, loss.name), gain, loss)


def rsi_zone(
    period: int = 14, overbought: float = OVERBOUGHT, oversold: float = OVERSOLD
) -> Rolling:
    """Return ``zone``: overbought, oversold or neutral, based on the RSI to six decimal places."""
    rsi_col = rsi(period)
    zone_expr = f"""CASE
        WHEN {rsi_col} >= {overbought} + 5e-7 THEN 'overbought'
        WHEN {rsi_col} < {oversold} - 5e-7 THEN 'oversold'
        ELSE 'neutral'
    END"""
    return derive_rolling("zone", zone_expr, rsi_col)


def average_true_range(period: int = 14) -> Rolling:
    """Return ``atr_<period>``, the moving average of the true range."""
    return trailing_mean(TRUE_RANGE, period).called(f"atr_{period}")


def price_channel(period: int = 20) -> tuple[Rolling, Rolling]:
    """Return ``channel_high`` and ``channel_low``, the window's highest high and lowest low."""
    high = trailing_agg("max", "high", period)
    low = trailing_agg("min", "low", period)
    return high.called("channel_high"), low.called("channel_low")


def stochastic(period: int = 14) -> Rolling:
    """Return ``stochastic_<period>``, the position of the close in the price channel (%K).

    The value is null if the channel has zero width.
    """
    high = trailing_agg("max", "high", period)
    low = trailing_agg("min", "low", period)
    percent_k = f"IF({high} > {low}, 100 * (close - {low}) / ({high} - {low}), NULL)"
    return derive_rolling(f"stochastic_{period}", percent_k, high, low)


def relative_volume(period: int = 20) -> Rolling:
    """Return ``volume_ratio``, the bar's volume divided by the trailing mean volume."""
    avg_volume = trailing_mean("volume", period)
    return derive_rolling("volume_ratio", f"volume / {avg_volume}", avg_volume)


# The 15 indicators of a fully enriched bar.
STANDARD_INDICATORS = (
    *(sma(period) for period in SMA_PERIODS),
    rolling_stddev(),
    bollinger_bands().upper,
    bollinger_bands().lower,
    *macd(),
    *(rsi(period) for period in RSI_PERIODS),
)

# The indicators that a report or screener shows for the latest bar.
SNAPSHOT_INDICATORS = (rsi(), macd().line, macd().signal, *bollinger_bands())
