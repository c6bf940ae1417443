"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames; :mod:`basketry.llm.jobs`
applies the operators to the ``documents``, ``pages``, ``benchmark`` and
``conversations`` tables.  Nothing else in the library depends on this
subpackage.
"""
