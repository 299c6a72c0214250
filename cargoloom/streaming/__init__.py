"""Jobs that publish to the shipment topic or consume it with Structured Streaming."""
