"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (`doc_id`, `text`, `lang`, `source`) or
conversations; `jobs` applies them to the tables of a folder. Operators read only the columns they
name, so extra columns never clash, and treat a null text as an empty one.
"""
