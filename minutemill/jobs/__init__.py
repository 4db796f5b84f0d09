"""Jobs that export, rebuild and maintain stored metrics."""
