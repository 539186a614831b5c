"""Ridership, station and map reports, implemented as DataFrame transformations."""
