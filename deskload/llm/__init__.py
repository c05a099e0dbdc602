"""Operators that prepare text, token and vector data for model training."""
