"""Structured Streaming jobs: the crawl feed into the store, partner files into tagger input."""
