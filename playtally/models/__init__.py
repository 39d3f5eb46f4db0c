"""Statistical models of players and levels, each fitted with Spark on the full event dataset."""
