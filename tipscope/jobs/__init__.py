"""Batch jobs that write their results to given paths. Each is safe to rerun after an interruption."""
