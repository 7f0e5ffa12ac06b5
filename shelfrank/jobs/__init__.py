"""Batch job entry points. Each job reads its inputs from the given paths and writes its outputs to storage."""
