"""Column expressions: parsing, currency, file-name fields, bands and tiers, text."""
