"""Batch jobs that combine operators and models, write outputs to a workspace and log metrics."""
