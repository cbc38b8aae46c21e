"""Preparing large text corpora for model training: scoring, de-duplication, tokens, packing, sharding, search."""
