"""Preparation of language-model training data on Spark.

Each module holds one operator on DataFrames. ``queries`` applies them to a
folder of input tables with production parameters.
"""
