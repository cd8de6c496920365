"""Preparation of text corpora for language-model training: quality, language, secrets,
duplicates, benchmark leaks and tokenisation, as Spark jobs over a table of documents."""
