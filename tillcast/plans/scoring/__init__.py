"""Jobs that evaluate, blend and export externally submitted forecasts."""
