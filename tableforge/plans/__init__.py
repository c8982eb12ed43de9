"""Whole jobs over the retail model, each a function of (spark, dataset folder) returning a DataFrame."""
