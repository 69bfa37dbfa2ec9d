"""Preparing text corpora for language-model training.

Each module holds one operator that takes DataFrames and returns DataFrames:
licence lookup, main text of web pages, toxicity scores, sequence packing,
near-duplicate groups, compression-based quality rules, token counts of flat
files, directly addressable token files, removal of repeated passages, and
benchmark decontamination.  :mod:`panelcast.llm.queries` applies them to a
folder of tables.
"""
