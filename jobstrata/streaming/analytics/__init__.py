"""Streaming analytics updated incrementally from the topics. Late messages are not dropped."""
