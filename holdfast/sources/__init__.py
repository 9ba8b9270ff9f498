"""Readers and writers for input tables, CSV deliveries, reports, stores and manifests."""
