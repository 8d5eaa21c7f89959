"""Batch jobs that compose sources, operators and sinks, and that are safe to rerun."""
