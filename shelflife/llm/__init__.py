"""Preparation of text corpora for language-model training: filtering, de-duplication,
decontamination, language identification, tokenization and scoring.

Every operator takes and returns DataFrames with documents in columns ``doc_id`` and
``text``; further columns are left alone. A null text counts as an empty one.
"""
