"""Composite jobs: report builds, imports and refreshes over the raw store."""
