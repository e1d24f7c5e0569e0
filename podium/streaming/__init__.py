"""Streaming versions of the roster reports with checkpointed state."""
