"""Model evaluation: backtests, out-of-sample errors and assumption diagnostics."""
