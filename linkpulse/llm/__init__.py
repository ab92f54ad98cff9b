"""Operators for preparing text corpora: cleaning, deduplicating, mixing, packing and scoring."""
