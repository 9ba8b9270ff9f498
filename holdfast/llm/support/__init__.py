"""Shared utilities for corpus operators: word splitting, batching, skew-tolerant joins and connected components."""
