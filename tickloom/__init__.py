"""Market-data ingestion, quality control and analytics on Apache Spark."""
