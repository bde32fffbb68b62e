"""Corpus preparation for language-model training: find, score, clean and mix documents."""
