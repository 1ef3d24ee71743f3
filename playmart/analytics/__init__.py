"""Analytics on songs, listeners, sessions and activity over time."""
