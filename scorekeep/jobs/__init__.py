"""Batch jobs that load and maintain the evaluation tables."""
