"""Preparation of text corpora for training language models: filtering,
near-duplicate removal, decontamination, redaction and tokenisation."""
