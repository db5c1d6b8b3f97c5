"""Continuously running jobs over arriving rows, restartable from checkpoints."""
