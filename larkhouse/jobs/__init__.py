"""Batch jobs that load, build, publish and back up stored tables. Each is safe to interrupt and rerun."""
