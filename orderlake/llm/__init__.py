"""Preparation of text corpora for training language models.

Every operator takes a DataFrame of documents and returns a DataFrame;
``orderlake.llm.reports`` applies them to a folder of Parquet tables.
"""
