"""Shipment analytics on Spark: CSV exports to events, events to tables, tables to reports."""

__version__ = "0.1.0"
