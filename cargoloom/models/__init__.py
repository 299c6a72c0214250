"""Prediction, forecasting and clustering models trained on orders and shipments."""
