"""Dashboard reports built on the fact table.

Every report first aggregates the facts to a table whose size depends only on the zones and the date
range. Window and ranking functions run over that aggregate, never over individual trips.
"""
