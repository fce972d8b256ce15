"""Corpus preparation for language-model training: cleaning, deduplication, classification and
packing of text documents and web pages. Nothing else in the library imports this package."""
