"""Operators that prepare text, vectors and urls for training language models."""
