"""One callable per named query, taking a session and a folder of raw tables."""
