"""Analytics marts for activity, albums, posts, users and revenue."""
