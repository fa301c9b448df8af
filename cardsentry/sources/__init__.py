"""Readers and writers for the transaction, prediction, message and upload tables."""
