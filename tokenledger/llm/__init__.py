"""Operators that prepare a text corpus for training a language model.

Operators take document DataFrames with an integer `doc_id` and a `text` column, and read no other
columns unless documented. Extra columns therefore never affect a result, whatever their names.
`queries` applies each operator to a directory of tables. The rest of the library does not depend on
this package.
"""
