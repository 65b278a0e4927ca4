"""Writers: result tables, frozen baselines, run logs and topic messages."""
