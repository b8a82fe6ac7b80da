"""Money transfer reporting: validation, regulatory volumes and data-quality reports."""
