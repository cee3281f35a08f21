"""Structured Streaming jobs for landed batches and the transaction topic."""
