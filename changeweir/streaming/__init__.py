"""Structured Streaming jobs that resume from checkpoints without losing or duplicating rows."""
