"""Operators that prepare text documents for language-model training.

Every operator takes a DataFrame of documents and reads only the columns it is
told to (``text`` and ``doc_id`` by default), so further columns of any name
do no harm.  Nothing else in the library imports this package.
"""
