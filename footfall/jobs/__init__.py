"""Batch jobs that write outputs and update stored state. Each is safe to rerun after an interruption."""
