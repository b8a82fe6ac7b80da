"""Real estate: cleaned flat listings and what drives their price."""
