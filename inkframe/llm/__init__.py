"""Preparation of language-model training data: cleaning, deduplication, scoring, sharding and packing."""
