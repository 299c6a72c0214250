"""Data sources: CSV exports, the shipment topic and the input tables in a data directory."""
