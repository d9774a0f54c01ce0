"""Input sources: tables, the message feed, text files and the landing area."""
