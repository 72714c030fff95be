"""Structured Streaming jobs that keep traffic reports current as files arrive."""
