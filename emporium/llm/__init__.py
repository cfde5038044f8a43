"""Operators for preparing text corpora that language models are trained on.

Every operator takes and returns DataFrames. Intermediate tables that several
later steps read are written below the session's shared folder, so that a lost
executor costs only the tasks it was running.
"""
