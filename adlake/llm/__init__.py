"""Operators that prepare text for training language models: filtering, deduplication, mixing, encoding.

Every operator takes and returns DataFrames and keeps its own general interface; :mod:`adlake.llm.jobs`
applies each one to a folder of tables. Nothing outside this package imports it.
"""
