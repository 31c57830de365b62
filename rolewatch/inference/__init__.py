"""Attribute extraction and fit scoring for postings, using rules or a hosted language model."""
