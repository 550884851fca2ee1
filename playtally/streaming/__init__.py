"""Structured Streaming jobs. Each job defines its flows, and ``runtime.run_flows`` runs them."""
