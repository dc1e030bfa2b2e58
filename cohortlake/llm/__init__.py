"""Operators for preparing text corpora: filters, deduplication, extraction, sharding and encoding."""
