"""Operators for preparing language-model training text: cleaning, scoring, deduplication, tokens, archives."""
