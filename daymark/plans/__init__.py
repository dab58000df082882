"""Batch jobs that compose operators, persist the results and report on them."""
