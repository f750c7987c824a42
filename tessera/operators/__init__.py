"""DataFrame -> DataFrame operators over panels, scores, models and profiles."""
