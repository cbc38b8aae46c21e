"""One job per analysis, each a function of (spark, data_dir) returning a DataFrame."""
