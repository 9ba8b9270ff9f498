"""Structured Streaming jobs. They reuse the batch operators, so streaming and batch results match."""
