"""Sources: stored tables, landed API pages, request windows, the live API."""
