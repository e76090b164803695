"""DataFrame -> DataFrame building blocks of the recommender and its data jobs."""
