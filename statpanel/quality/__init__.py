"""Data quality checks for bad data that publishing would silently drop, misparse or propagate."""
