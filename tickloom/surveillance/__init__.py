"""Surveillance rules that detect off-market trades and signs of market manipulation."""
