"""Operators that prepare text for language-model training.

Each module holds one operator as a function of DataFrames, and a job of the
same shape as the other packages': a function of ``(spark, root)`` that
applies the operator to the table it is meant for.
"""
