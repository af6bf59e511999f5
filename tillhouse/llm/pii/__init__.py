"""Detect and redact PII and secrets using validated patterns and gradient-boosted trees."""
