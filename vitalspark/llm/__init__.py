"""Preparing text for language-model training: counting, cleaning, encoding and archiving documents."""
