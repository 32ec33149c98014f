"""Reports on the music business: performers, bands, managers, studios, tours and songs."""
