"""Structured Streaming jobs that incrementally update the tiers as files arrive."""
