"""Batch jobs that load, update and publish stored data."""
