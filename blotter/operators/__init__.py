"""DataFrame -> DataFrame steps: cleaning, statistics, quality reports and updates."""
