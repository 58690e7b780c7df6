"""Preparation of training text: chat rendering, extraction, tokenising, deduplication, filtering and packing."""
