"""Preparing training text for language models: cleaning, deduplication, tokens and packing."""
