"""Writers: page files, keyed score tables and message topics."""
