"""Jobs: stage graphs and named entry points over a dataset root."""
