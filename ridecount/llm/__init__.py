"""Preparation of text corpora for language-model training.

Each module holds one operator with its own general interface; ``jobs`` holds
the runnable jobs, each a function of (spark, data_dir).
"""
