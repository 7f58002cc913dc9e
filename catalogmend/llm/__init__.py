"""Corpus preparation for language-model training, as Spark jobs.

Each module holds one operator with a general interface: repeated passages, quality
scores, languages, fingerprints, near copies, benchmark leaks, chat formatting,
secrets, main text of web pages, and mixing of sources. ``jobs`` applies them to a
folder of tables. Nothing else in the library imports this package.
"""
