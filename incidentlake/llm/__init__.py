"""Operators for building text training corpora from tables of documents."""
