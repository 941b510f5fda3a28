"""Reports for warehouse users. Each order is counted once, at its latest revision, regardless of status."""
