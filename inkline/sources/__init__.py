"""Readers: stored tables, edge lists, bibliography dumps, title maps, numbered files, HTML pages and text files read back in line order."""
