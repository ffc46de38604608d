"""Operators for preparing language-model training data: search, decontamination, extraction,
sharding, personal data, near duplicates, mixing, scoring, token files and toxicity."""
