"""Functions from DataFrames to DataFrames: the catalog's rules and the questions asked of it.

Most only build a plan. Those that look for heavy keys or work in passes also run jobs when called.
"""
