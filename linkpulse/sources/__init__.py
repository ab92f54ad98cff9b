"""Readers and decoders of the topics the jobs consume."""
