"""Operators that turn a crawl into training data: extract, filter, deduplicate, tokenize, pack."""
