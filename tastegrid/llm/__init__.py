"""Operators that prepare a text corpus for language-model training. See the README in this folder."""
