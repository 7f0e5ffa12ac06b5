"""Distributed trainers for the retrieval model, the re-ranker and their baselines."""
