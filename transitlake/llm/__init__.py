"""Preparing text corpora for language-model training: filters, de-duplication, scoring and packing.

Every operator takes DataFrames and returns DataFrames; beside each one stands a
function of (spark, folder) that applies it to a folder of Parquet tables.
"""
