"""Batch jobs: each reads input paths, writes output paths and returns a report or its main result."""
