"""Jobs: operators composed with reads and writes, runnable on a schedule."""
