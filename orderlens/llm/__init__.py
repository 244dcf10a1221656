"""Corpus preparation for language-model training: cleaning, deduplication, screening and encoding.

Every operator takes and returns DataFrames. Work on whole texts runs in
Arrow batches inside Spark tasks; grouping, joins and repeated passes are
Spark's.
"""
