"""Retail sales, customer, demand and stock analytics on Apache Spark."""

from tillwise.errors import DataError
from tillwise.session import get_spark
from tillwise.sources.tables import RetailTables

__all__ = ["DataError", "RetailTables", "get_spark"]
