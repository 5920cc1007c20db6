"""Preparing text corpora for language-model training: dedup, filters, scoring, mixing and tokenizing.

Each module holds one operator on DataFrames; ``queries`` applies them to a
folder of corpus tables with production settings.
"""
