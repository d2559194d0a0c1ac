"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents (or conversations);
``queries`` applies them to the tables of a data folder with production
settings.
"""
