"""Readers for trip files, the zone lookup and the live feed, and table sinks."""
