"""Individual steps of the warehouse and weather jobs, for debugging a build or standalone use."""
