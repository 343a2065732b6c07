"""Second-pass matching: find the counterparts of breaks that an exact-key comparison misses."""
