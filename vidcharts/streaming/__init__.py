"""Structured Streaming jobs that keep the snapshot tables current as files arrive."""
