"""Readers and writers for input tables, the price store, the landing zone and the live feed."""
