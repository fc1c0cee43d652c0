"""Outputs that join records to the subject roster: the flat input, case listings, profiles and person linkage."""
