"""Range scans over tables clustered by the scan key."""
