"""Audits and quarantines for each pipeline stage: pages, messages, landing files and rows."""
