"""Operators that prepare text and vector corpora for training language models."""
