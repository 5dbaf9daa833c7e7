"""Operators that prepare training text: filtering, deduplication, decontamination, tokenising.

Each module holds one operator with its general interface, and the query that applies it
to a folder of tables.
"""
