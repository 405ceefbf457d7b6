"""Preparation of text corpora for language models: cleaning, copies, tokens."""
