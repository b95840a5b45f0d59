"""Operators that turn a crawl into training data: language, quality, duplicates, leaks, secrets, packing and sharding."""
