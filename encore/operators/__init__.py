"""DataFrame operators: cleaning, sessions, rankings, catalog and analyses."""
