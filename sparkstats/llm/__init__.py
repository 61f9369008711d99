"""Preparation of training text for language models: scoring, filtering, deduplication, tokenizing and packing."""
