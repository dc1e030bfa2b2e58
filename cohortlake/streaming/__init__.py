"""Structured Streaming jobs that keep silver and gold current as encounter lines land."""
