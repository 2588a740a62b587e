"""Column expressions shared by the models and reports.

All of them give the same result in any session time zone, and with ANSI mode on or off.
"""
