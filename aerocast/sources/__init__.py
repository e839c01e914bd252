"""Readers and parsers for every input kind: tables, topic messages, feed documents,
sheets, weather history and the Parquet archive."""
