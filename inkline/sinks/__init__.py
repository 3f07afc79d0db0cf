"""Writers: ordered text files per key, id sets, edge lists, encoded lines, append-only stores, quarantine tables."""
