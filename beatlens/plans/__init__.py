"""The analyses, each a function of typed DataFrames returning a lazy DataFrame."""
