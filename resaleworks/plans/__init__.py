"""Batch jobs that compose operators, write outputs and log the results."""
