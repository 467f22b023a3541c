"""Ingestion of raw frames into typed trades, typed quotes, envelopes and rejects."""
