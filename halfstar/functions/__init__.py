"""Column expressions for ratings, movies, time and prediction error, implemented without UDFs."""
