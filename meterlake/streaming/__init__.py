"""Structured Streaming jobs that incrementally update the layers and marts as files arrive."""
