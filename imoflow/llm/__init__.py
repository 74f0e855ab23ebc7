"""Operators that prepare text corpora for training language models, and the pipeline's queries."""
