"""Bars, liquidity, execution quality, volatility and cross-asset prices."""
