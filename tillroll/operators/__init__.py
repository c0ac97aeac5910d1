"""DataFrame transformations for data cleaning and analysis."""
