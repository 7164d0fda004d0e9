"""Batch jobs that read from and write to paths. Each is safe to rerun after an interruption."""
