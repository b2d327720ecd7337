"""Structured Streaming jobs. Each processes all available messages and stops, or runs on a trigger interval."""
