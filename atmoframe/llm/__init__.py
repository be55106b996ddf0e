"""Preparation of text for training language models: scoring, filtering, matching, packing and storing documents.

Every operator takes DataFrames and returns DataFrames; :mod:`atmoframe.llm.jobs` applies them to a folder of
Parquet tables.  Operators read only the columns they name, so further columns of the input never clash.
"""
