"""Readers for the retail tables, and atomic writers that never expose partial results."""
