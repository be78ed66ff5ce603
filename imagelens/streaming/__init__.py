"""Structured Streaming jobs that process the feed of individual images from hospitals."""
