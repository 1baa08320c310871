"""Embedding model benchmarks. Each run encodes every text twice with every model and evaluates the responses."""
