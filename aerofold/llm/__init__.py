"""Operators that prepare documents, pages and embeddings as language-model training data."""
