"""Statistical models of boiler use, feed rates and reporting behaviour."""
