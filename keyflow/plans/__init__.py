"""The jobs, one module per domain, each a function of (spark, data_dir) returning a DataFrame."""
