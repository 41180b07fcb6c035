"""Statistical models of prices, latency, spend, usage patterns and topics."""
