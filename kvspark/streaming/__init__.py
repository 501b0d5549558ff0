"""Streaming jobs that keep stores up to date as entries arrive."""
