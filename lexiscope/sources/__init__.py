"""Readers: stored tables, page files, coordinates, the lexicon and topics."""
