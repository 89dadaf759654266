"""MLlib pipelines: the per-word review classifier and the digit decision trees."""
