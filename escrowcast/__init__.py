"""Spark-native toolkit for escrow-balance forecasting of housing construction.

The package builds monthly panels of real-estate sales and the money held on
escrow accounts against them, matches free-text permit numbers to accounts,
attaches key rates and distance-weighted local market prices, derives
time-series features with window expressions, cross-validates and recursively
forecasts with Spark ML, and composes share and price forecasts into balance
forecasts with backtest metrics.  Every job is DataFrame in, DataFrame out.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
