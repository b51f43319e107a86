"""Statistical models fitted to curated yields and weather."""
