"""Operators that prepare text corpora and embeddings for language-model training.

Each module is one operator with an interface of its own; the functions taking
``(spark, tables_dir)`` apply it to the stored ``documents`` or ``embeddings``
table. The work runs in Spark tasks; per-document steps are numpy kernels over
Arrow batches.
"""
