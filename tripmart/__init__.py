"""Spark pipelines that turn monthly taxi trip files into conformed data, marts, audits and reports."""
