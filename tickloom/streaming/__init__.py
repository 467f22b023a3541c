"""Structured Streaming jobs. Each resumes from its checkpoint and can safely retry a batch."""
