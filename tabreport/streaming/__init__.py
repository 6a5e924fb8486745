"""Structured Streaming jobs: delivered sales files and uploads processed as they arrive."""
