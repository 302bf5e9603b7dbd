"""Operators that clean, deduplicate and pack text corpora for training language models.

``corpus`` holds the jobs over stored tables; the other modules hold one operator each.
"""
