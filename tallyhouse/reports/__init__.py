"""Sales reports. Each takes cleaned sales and returns a DataFrame with exact decimal amounts."""
