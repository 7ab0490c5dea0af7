"""Preparing text corpora for language-model training, as Spark jobs.

Operators take and return DataFrames. Words are runs of characters other than ASCII white
space, so they can be found in the UTF-8 bytes of a text without decoding it.
"""
