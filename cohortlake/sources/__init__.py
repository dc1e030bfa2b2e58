"""Declared input schemas, table readers, the layer store and the landing ingest."""
