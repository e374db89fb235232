"""Text preprocessing for language model training: tokenization, scoring, deduplication and mixing.

Each module implements one DataFrame operator, and `martwright.llm.jobs` applies them to stored
tables. Nothing else in the library imports this package.
"""
