"""Batch jobs that backfill, repair and reorganize warehouse tables."""
