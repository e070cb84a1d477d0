"""Operators for preparing language-model training data: cleaning, deduplicating, scoring, mixing and formatting text."""
