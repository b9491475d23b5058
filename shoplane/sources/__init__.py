"""Readers: the shop tables in batch and as streams, id ranges, synthetic events."""
