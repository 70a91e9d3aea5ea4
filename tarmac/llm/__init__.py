"""Preparation of training text: cleaning, filtering, deduplication, formatting and encoding.

Every operator takes and returns DataFrames and reads only the columns it names, so tables may
carry further columns. ``queries`` applies the operators to the tables of a folder.
"""
