"""Detect daily and half-hourly divergences between news sentiment, prices and volatility."""

__version__ = "0.1.0"
