"""Preparation of text corpora for language-model training.

Operators take a table of documents and return a DataFrame; jobs over a data
folder are in :mod:`salescope.llm.jobs`.
"""
