"""Preparation of text and vectors for language-model training, on Spark."""
