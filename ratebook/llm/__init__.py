"""Training corpus preparation: filtering, deduplication, scoring, mixing and encoding.

Document DataFrames have an integer `doc_id` column and a `text` column. Null text is always treated
as empty. Operators that add columns overwrite those with the same name and preserve all others.
"""
