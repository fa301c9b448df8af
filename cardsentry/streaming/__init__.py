"""Structured Streaming jobs: publish unscored transactions, score the message stream
(with dead letters and alerts), and keep running prediction statistics."""
