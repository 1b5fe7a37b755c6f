"""Readers and writers of the payment tables."""
