"""Audits that report data quality issues and how the models handled them."""
