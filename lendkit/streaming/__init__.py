"""Streaming versions of the feed jobs, with checkpointed state."""
