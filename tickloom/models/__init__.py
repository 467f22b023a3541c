"""Models fitted on the tick tables."""
