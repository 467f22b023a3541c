"""Prepare text corpora for training language models. Nothing else in the library imports this.

Per-text operators return every input row, including duplicates, with result columns added. A result
column replaces an input column of the same name; all other columns pass through unchanged,
regardless of their names or null values. Null text is treated as an empty string, and invalid UTF-8
bytes as U+FFFD. Texts are always processed in full.
"""
