"""Preparation of training corpora for language models: cleaning, deduplication, tokens and packing.

Every operator takes and returns DataFrames. ``queries`` runs each one over the tables of a
data folder.
"""
