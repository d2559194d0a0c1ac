"""Column expressions: text spans and matches, tariff codes, dates and amounts."""
