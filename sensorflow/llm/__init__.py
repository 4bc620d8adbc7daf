"""Preparing text and embeddings for training language models, at corpus scale."""
