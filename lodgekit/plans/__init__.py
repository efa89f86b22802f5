"""The jobs: curation, market and price reports, profiles, calendar, reviews, models."""
