"""Structured Streaming jobs fed by trip files arriving in a folder."""
