"""Readers of the shop's inputs: parquet tables, CSV exports, topic messages, cell stores."""
