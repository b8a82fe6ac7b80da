"""Video games: the cleaned catalogue, regional market shares and score comparisons."""
