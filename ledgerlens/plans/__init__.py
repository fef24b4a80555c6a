"""End-to-end plans: the daily trading report, the quality audit, sales ranking and feed loading."""
