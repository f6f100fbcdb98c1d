"""Models fitted to bars: forecasting, classification, clustering, volatility and pattern search."""
