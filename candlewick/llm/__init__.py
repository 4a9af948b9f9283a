"""Corpus preparation for language-model training: one module per operator,
:mod:`candlewick.llm.queries` runs each over a folder of tables."""
