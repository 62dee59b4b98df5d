"""Lightweight statistical models of deliveries, ratings and demand, fitted with aggregations."""
