"""Output storage: scratch space, plain tables and tables written incrementally in batches."""
