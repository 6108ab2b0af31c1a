"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames. Text work runs
inside Spark tasks on Arrow batches, cut into blocks of bounded size, so a task's
memory depends on the block and on its longest document, not on the table.
"""
