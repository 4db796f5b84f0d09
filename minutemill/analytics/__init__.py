"""Reports and models over logs, requests and stored metrics."""
