"""Operators that prepare text for training language models, each DataFrame in, DataFrame out."""
