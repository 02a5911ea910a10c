"""Text corpus preparation for language model training: filtering, deduplication, scoring, mixing and batching.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Output columns overwrite input columns of the same
name, and extra input columns do not affect the results. :mod:`riskframe.llm.jobs` runs the operators on stored tables.
"""
