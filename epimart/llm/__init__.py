"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general interface, and a job function of ``(spark, folder)`` that applies it to
a folder of tables. The modules import one another and the general session helpers only.
"""
