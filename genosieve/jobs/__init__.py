"""Jobs that write persistent outputs: reports and tables."""
