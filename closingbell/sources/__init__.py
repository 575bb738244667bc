"""Readers for landed inputs: price-line tables, raw price files, profiles, stored tables."""
